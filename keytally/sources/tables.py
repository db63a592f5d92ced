"""Render table rows as comma-delimited text lines.

Used to feed tabular data to the text jobs: each row becomes one line of
comma-separated fields. NULL renders as an empty field (``concat_ws`` would drop
it and shift the later fields); no quoting is added, so a comma inside a text
value shifts the later fields, exactly as it would in an exported file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render_field(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def render_lines(df: DataFrame, fields: Sequence[Column], delimiter: str = ",") -> DataFrame:
    """One ``value`` line per row, the rendered fields joined by ``delimiter``."""
    parts: list[Column] = []
    for i, field in enumerate(fields):
        if i:
            parts.append(F.lit(delimiter))
        parts.append(render_field(field))
    return df.select(F.concat(*parts).alias("value"))


def lineitem_fields(lineitem: DataFrame) -> list[Column]:
    """The nine-field layout used for line items.

    Positions: 0 order key, 1 line number, 2 supplier key, 3 quantity truncated
    toward zero, 4 ship date as yyyy-MM-dd, 5 line status, 6 part key, 7 return
    flag, 8 an empty trailing field.
    """
    return [
        lineitem["l_orderkey"],
        lineitem["l_linenumber"],
        lineitem["l_suppkey"],
        lineitem["l_quantity"].cast("bigint"),
        F.date_format(lineitem["l_shipdate"], "yyyy-MM-dd"),
        lineitem["l_linestatus"],
        lineitem["l_partkey"],
        lineitem["l_returnflag"],
        F.lit(""),
    ]
