"""The field-pair count job and its variants.

``count_field_pairs`` turns a folder of comma-delimited records into a sorted
frequency table of ``field6*field7`` keys. The plan, end to end::

    text scan (hidden files pruned at listing)
      -> project: decode, split, width check, key      (one generated stage)
      -> partial count -> shuffle by key -> final count
      -> range shuffle by key -> sort -> text write

The only shuffles are the aggregation's (after map-side partial counting, so a
hot key costs one row per task) and the range shuffle that makes the output
globally ordered while it is written in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.errors import OutputExistsError
from keytally.fs import exists
from keytally.functions.fields import has_min_fields
from keytally.operators.counting import count_by_key, sum_by_key
from keytally.operators.records import DEFAULT_POSITIONS, RECORD_WIDTH, keyed_lines
from keytally.plans.lines import short_records
from keytally.sinks.kv_text import write_kv_text
from keytally.sinks.tables import write_table
from keytally.sources.text import read_lines

WEIGHT_POSITION = 3


def keyed_records(spark: SparkSession, input_path: str, *,
                  positions: Sequence[int] = DEFAULT_POSITIONS, separator: str = "*",
                  delimiter: str = ",", min_fields: int | None = RECORD_WIDTH,
                  pattern: str | None = None, path_filter=None, subfolder: str | None = None,
                  keep: Sequence[str] = (), weight_position: int | None = None) -> DataFrame:
    """Every read line as its ``key`` (plus ``keep`` columns); short lines fail the job."""
    lines = read_lines(spark, input_path, pattern=pattern, path_filter=path_filter,
                       subfolder=subfolder)
    return keyed_lines(lines, positions, separator, delimiter, min_fields, keep,
                       weight_position)


def field_pair_counts(spark: SparkSession, input_path: str, *,
                      positions: Sequence[int] = DEFAULT_POSITIONS, separator: str = "*",
                      delimiter: str = ",", min_fields: int | None = RECORD_WIDTH,
                      pattern: str | None = None, path_filter=None) -> DataFrame:
    """Unordered ``key, cnt`` of the folder."""
    keyed = keyed_records(spark, input_path, positions=positions, separator=separator,
                          delimiter=delimiter, min_fields=min_fields, pattern=pattern,
                          path_filter=path_filter)
    return count_by_key(keyed)


def _finish(spark: SparkSession, result: DataFrame, output_path: str | None,
            value: str, single_file: bool = False) -> DataFrame:
    if output_path is None:
        return result.orderBy("key")
    return write_kv_text(result, output_path, value=value, single_file=single_file)


def count_field_pairs(spark: SparkSession, input_path: str, output_path: str | None = None,
                      *, single_file: bool = False,
                      positions: Sequence[int] = DEFAULT_POSITIONS, separator: str = "*",
                      delimiter: str = ",", min_fields: int | None = None,
                      pattern: str | None = None) -> DataFrame:
    """Count lines per composite key and write ``key<TAB>cnt`` in key byte order.

    With ``output_path`` the counts are written (the folder must not exist) and
    the written result is returned; without it the ordered counts are returned
    lazily. ``single_file`` writes the whole result as one sorted file.
    ``pattern`` restricts the read to file names matching a glob (``*.gz``).
    Raises ``ShortRecordError`` when a read line lacks one of the positions, or
    has fewer than ``min_fields`` fields where that is given.
    """
    counts = field_pair_counts(spark, input_path, positions=positions, separator=separator,
                               delimiter=delimiter, min_fields=min_fields, pattern=pattern)
    return _finish(spark, counts, output_path, "cnt", single_file)


def sum_field_pairs(spark: SparkSession, input_path: str, output_path: str | None = None,
                    *, weight_position: int = WEIGHT_POSITION,
                    positions: Sequence[int] = DEFAULT_POSITIONS, separator: str = "*",
                    delimiter: str = ",", min_fields: int | None = RECORD_WIDTH) -> DataFrame:
    """Sum the integer field ``weight_position`` per key, written as ``key<TAB>total``.

    A field is a weight only when it is an optional '-' then 1 to 18 ASCII
    digits; a key none of whose lines has a weight gets a NULL total (written
    as nothing after the tab).
    """
    keyed = keyed_records(spark, input_path, positions=positions, separator=separator,
                          delimiter=delimiter, min_fields=min_fields,
                          weight_position=weight_position)
    totals = sum_by_key(keyed, "weight")
    return _finish(spark, totals, output_path, "total")


def count_field_pairs_per_file(spark: SparkSession, input_path: str) -> DataFrame:
    """``file_path, key, cnt`` for every visible file, ordered by file then key."""
    keyed = keyed_records(spark, input_path, keep=("file_path",))
    return count_by_key(keyed, ["file_path", "key"]).orderBy("file_path", "key")


def count_distinct_keys(spark: SparkSession, input_path: str) -> DataFrame:
    """One row: ``n_lines`` read and ``n_keys`` distinct keys (zeros for no input)."""
    counts = field_pair_counts(spark, input_path)
    return counts.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"))


def write_count_table(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Write the counts as a typed Parquet table (refusing an existing one); read it back."""
    counts = field_pair_counts(spark, input_path)
    write_table(counts, table_path)
    return spark.read.parquet(table_path).select("key", "cnt").orderBy("key")


def count_quarantined(spark: SparkSession, input_path: str, output_path: str,
                      quarantine_path: str, *, min_fields: int = RECORD_WIDTH) -> DataFrame:
    """Count the good lines; set lines with fewer than ``min_fields`` fields aside.

    The quarantine is a typed table of ``file_path, line_no, n_fields, line``;
    the counts are written as ``key<TAB>cnt``. Two scans: the quarantine needs
    line numbers, the counts do not.
    """
    # Both outputs are refused before either is written.
    for path in (output_path, quarantine_path):
        if exists(spark, path):
            raise OutputExistsError(f"PATH_ALREADY_EXISTS: output folder {path} already exists")
    write_table(short_records(spark, input_path, min_fields=min_fields), quarantine_path)
    lines = read_lines(spark, input_path)
    good = lines.where(has_min_fields("value", ",", min_fields))
    counts = count_by_key(keyed_lines(good, min_fields=min_fields))
    return _finish(spark, counts, output_path, "cnt")

