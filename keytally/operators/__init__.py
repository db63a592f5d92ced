"""DataFrame operators: records and keys, counting and ranking, sketches."""

from keytally.operators.counting import (
    count_by_key,
    hot_keys,
    sort_by_key,
    sum_by_key,
    top_k,
)
from keytally.operators.records import checked_fields, keyed_lines, short_lines, split_records

__all__ = [
    "checked_fields",
    "count_by_key",
    "hot_keys",
    "keyed_lines",
    "short_lines",
    "sort_by_key",
    "split_records",
    "sum_by_key",
    "top_k",
]
