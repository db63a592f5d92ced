"""Column expressions used by the jobs."""

from keytally.functions.fields import (
    composite_key,
    count_fields,
    delimiter_pattern,
    field_at,
    has_min_fields,
    key_from_fields,
    min_width,
    nth_field,
    parse_price,
    parse_weight,
    require_width,
    split_fields,
)
from keytally.functions.utf8 import count_invalid_bytes, decoded, is_valid, raw_bytes

__all__ = [
    "composite_key",
    "count_fields",
    "count_invalid_bytes",
    "decoded",
    "delimiter_pattern",
    "field_at",
    "has_min_fields",
    "is_valid",
    "key_from_fields",
    "min_width",
    "nth_field",
    "parse_price",
    "parse_weight",
    "raw_bytes",
    "require_width",
    "split_fields",
]
