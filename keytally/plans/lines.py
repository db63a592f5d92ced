"""Per-line views: every read line with its file and 1-based position.

These keep each line's origin so that a problem found in a count can be traced
back to its file and line. Positions come from ``read_numbered_lines``, which
numbers lines without shuffling them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.fields import count_fields, has_min_fields, key_from_fields
from keytally.functions.utf8 import count_invalid_bytes, is_valid, raw_bytes
from keytally.operators.records import (
    DEFAULT_POSITIONS,
    RECORD_WIDTH,
    checked_fields,
    split_records,
)
from keytally.sources.text import read_numbered_lines


def scan_lines(spark: SparkSession, input_path: str, pattern: str | None = None) -> DataFrame:
    """``file_path, line_no, value``: every read line, as the count job sees it."""
    return read_numbered_lines(spark, input_path, pattern=pattern)


def line_fields(spark: SparkSession, input_path: str, delimiter: str = ",") -> DataFrame:
    """``file_path, line_no, n_fields, fields``: each line split at every delimiter."""
    lines = read_numbered_lines(spark, input_path)
    return split_records(lines, delimiter).select("file_path", "line_no", "n_fields", "fields")


def _checked(spark: SparkSession, input_path: str, min_fields: int) -> DataFrame:
    lines = read_numbered_lines(spark, input_path)
    return checked_fields(lines, min_fields).select("file_path", "line_no", "fields")


def checked_widths(spark: SparkSession, input_path: str,
                   min_fields: int = RECORD_WIDTH) -> DataFrame:
    """``file_path, line_no, n_fields``; any line narrower than ``min_fields`` fails the job."""
    return _checked(spark, input_path, min_fields).select(
        "file_path", "line_no", F.size("fields").cast("int").alias("n_fields"))


def projected_fields(spark: SparkSession, input_path: str,
                     positions: Sequence[int] = DEFAULT_POSITIONS) -> DataFrame:
    """``file_path, line_no, f<p>...``: the chosen fields of every checked line."""
    checked = _checked(spark, input_path, max(RECORD_WIDTH, max(positions) + 1))
    return checked.select("file_path", "line_no",
                          *[F.col("fields").getItem(p).alias(f"f{p}") for p in positions])


def line_keys(spark: SparkSession, input_path: str, positions: Sequence[int] = DEFAULT_POSITIONS,
              separator: str = "*") -> DataFrame:
    """``file_path, line_no, key`` of every checked line."""
    checked = _checked(spark, input_path, max(RECORD_WIDTH, max(positions) + 1))
    return checked.select("file_path", "line_no",
                          key_from_fields("fields", positions, separator).alias("key"))


def short_records(spark: SparkSession, input_path: str,
                  min_fields: int = RECORD_WIDTH) -> DataFrame:
    """Every line narrower than ``min_fields``: ``file_path, line_no, n_fields, line``.

    Never fails; empty exactly when the count job would succeed.
    """
    lines = read_numbered_lines(spark, input_path)
    short = lines.where(~has_min_fields("value", ",", min_fields))
    return short.select("file_path", "line_no", count_fields("value", ",").alias("n_fields"),
                        F.col("value").alias("line"))


def invalid_utf8_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Lines whose raw bytes are not valid UTF-8: ``file_path, line_no, n_bad, value``.

    The validity test runs on the JVM; only the invalid lines reach the
    Arrow helper that counts their bad bytes.
    """
    lines = read_numbered_lines(spark, input_path, keep_raw=True)
    bad = lines.where(~is_valid("raw")).select("file_path", "line_no", "value",
                                              raw_bytes("raw").alias("raw"))
    return bad.select("file_path", "line_no",
                      count_invalid_bytes("raw").alias("n_bad"), "value")
