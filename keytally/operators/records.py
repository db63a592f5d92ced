"""From read lines to checked records and keys.

Each function adds columns in one projection over the scan, so split, width
check and key are evaluated once per line inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.errors import SHORT_RECORD_MARKER
from keytally.functions.fields import (
    composite_key,
    count_fields,
    has_min_fields,
    key_from_fields,
    min_width,
    nth_field,
    parse_weight,
    require_width,
    split_fields,
)

DEFAULT_POSITIONS = (6, 7)
RECORD_WIDTH = 8


def split_records(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Add ``fields`` (every field, empty ones kept) and ``n_fields``."""
    fields = split_fields(F.col("value"), delimiter)
    return lines.withColumn("fields", fields).withColumn(
        "n_fields", F.size("fields").cast("int"))


def field_counts(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Add ``n_fields`` without building the field array."""
    return lines.withColumn("n_fields", count_fields(F.col("value"), delimiter))


def checked_fields(lines: DataFrame, min_fields: int = RECORD_WIDTH,
                   delimiter: str = ",") -> DataFrame:
    """Add ``fields``; any line with fewer than ``min_fields`` fields fails the job."""
    where = F.col("file_path") if "file_path" in lines.columns else None
    # Split in its own projection: the check reads the array twice (its size
    # and the array itself), and Catalyst keeps a non-trivial expression that
    # is read twice in the projection below rather than computing it twice.
    split = lines.withColumn("fields", split_fields(F.col("value"), delimiter))
    return split.withColumn("fields", require_width(F.col("fields"), min_fields, where))


def keyed_lines(lines: DataFrame, positions: Sequence[int] = DEFAULT_POSITIONS,
                separator: str = "*", delimiter: str = ",",
                min_fields: int | None = RECORD_WIDTH, keep: Sequence[str] = (),
                weight_position: int | None = None) -> DataFrame:
    """``key`` (plus ``keep`` columns and optional ``weight``) of every line.

    The width required is ``max(positions) + 1``, raised to ``min_fields`` when
    the record format demands more; a shorter line fails the job.
    """
    width = min_width(list(positions) + ([weight_position] if weight_position is not None else []),
                      min_fields)
    if len(delimiter) == 1:
        return _keyed_by_index(lines, positions, separator, delimiter, width, keep,
                               weight_position)
    checked = checked_fields(lines, width, delimiter)
    cols = [F.col(c) for c in keep]
    cols.append(key_from_fields("fields", positions, separator).alias("key"))
    if weight_position is not None:
        cols.append(parse_weight(F.col("fields").getItem(weight_position)).alias("weight"))
    return checked.select(*cols)


def _keyed_by_index(lines: DataFrame, positions: Sequence[int], separator: str,
                    delimiter: str, width: int, keep: Sequence[str],
                    weight_position: int | None) -> DataFrame:
    """``keyed_lines`` for a one-character delimiter: byte-level field access.

    Only the fields the key needs are cut out of the line; no array of every
    field is built. Same rows as splitting, at a fraction of the cost.
    """
    value = F.col("value")
    message = F.lit(f"{SHORT_RECORD_MARKER}: a record has fewer than {width} fields")
    if "file_path" in lines.columns:
        message = F.concat(message, F.lit(" in "), F.col("file_path"))
    key = composite_key([nth_field(value, delimiter, p) for p in positions], separator)
    cols = [F.col(c) for c in keep]
    cols.append(F.when(has_min_fields(value, delimiter, width), key)
                .otherwise(F.raise_error(message)).alias("key"))
    if weight_position is not None:
        cols.append(parse_weight(nth_field(value, delimiter, weight_position)).alias("weight"))
    return lines.select(*cols)


def short_lines(lines: DataFrame, min_fields: int = RECORD_WIDTH,
                delimiter: str = ",") -> DataFrame:
    """Lines with fewer than ``min_fields`` fields, with ``n_fields``; never fails."""
    return field_counts(lines, delimiter).where(F.col("n_fields") < min_fields)
