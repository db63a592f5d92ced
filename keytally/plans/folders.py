"""Jobs that turn a record folder into another one, or into a typed table.

Written folders keep the layout of their input (``dt=YYYY-MM-DD`` folders and
the top level) and are read by all other jobs like the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.errors import OutputExistsError
from keytally.fs import exists
from keytally.functions.fields import parse_price, parse_weight
from keytally.operators.counting import count_by_key
from keytally.operators.records import RECORD_WIDTH, checked_fields, keyed_lines
from keytally.plans.days import event_time, folder_day
from keytally.reuse import keep
from keytally.sinks.record_text import FILE_BYTES, write_record_folder
from keytally.sinks.tables import write_table
from keytally.sources.text import read_lines, read_numbered_lines

#: Lines that stay next to each other when a folder is divided into files.
_RUN_BITS = 12


def folder_text(rel: Column) -> Column:
    """The date in the name of the ``dt=`` folder a relative path sits in, as text, or NULL."""
    return F.when(folder_day(rel).isNotNull(), F.substring(rel, 4, 10))


def _write_places(lines: DataFrame, output_path: str) -> None:
    """Write lines that carry their ``file_path`` and ``line_no``, in that order."""
    run = F.struct("file_path", F.shiftright("line_no", _RUN_BITS))
    write_record_folder(lines.withColumn("dt", folder_text(F.col("file_path"))), output_path,
                        run=run, order=("file_path", "line_no"))


def distinct_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """``file_path, line_no, value, n_copies, raw``: each distinct line at its first place.

    Lines are equal when their decoded texts are. The first place is the
    smallest path by its bytes, then the smallest line number. ``raw`` holds the
    first copy's own bytes where they are not valid UTF-8, else null. Lines are
    combined before and after one shuffle, so a line repeated any number of
    times costs a row per task.
    """
    lines = read_numbered_lines(spark, input_path, keep_raw=True)
    own = F.when(F.col("raw") != F.col("value"), F.col("raw"))
    first = F.min(F.struct("file_path", "line_no", own.alias("raw")))
    return (lines.groupBy("value").agg(first.alias("first"), F.count(F.lit(1)).alias("n_copies"))
            .select("first.file_path", "first.line_no", "value", "n_copies", "first.raw"))


def remove_resent_lines(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write a copy of a record folder with each distinct line once; return what was kept.

    The rows ``file_path, line_no, value, n_copies`` name each line's first
    place in the input, where it also stays in the output: in the same ``dt=`` folder or
    at the top level. They are kept for the caller, who passes them to
    ``keytally.reuse.release``. An existing output is refused.
    """
    _refuse(spark, output_path)
    kept = keep(distinct_lines(spark, input_path), tag=output_path)
    _write_places(kept.withColumn("value", F.coalesce("raw", "value")), output_path)
    return kept.drop("raw")


def compact_record_folder(spark: SparkSession, input_path: str, output_path: str,
                          file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite a record folder as few large text files per day; return its ``folder_sizes``.

    Every line keeps its bytes, invalid ones included; its end becomes LF and
    compressed files become plain ones, which tasks can share. Lines of one
    input file mostly stay together and in order.
    """
    lines = read_lines(spark, input_path, keep_raw=True).select(
        folder_text(F.col("file_path")).alias("dt"), F.col("raw").alias("value"),
        F.monotonically_increasing_id().alias("place"))
    write_record_folder(lines, output_path, run=F.shiftright("place", _RUN_BITS), order=("place",),
                        file_bytes=file_bytes)
    return folder_sizes(spark, output_path)


def folder_sizes(spark: SparkSession, path: str) -> DataFrame:
    """``day, n_lines, n_bytes`` per ``dt=`` folder; a null day for all lines outside of them.

    Bytes are those of the lines as stored, without their ends.
    """
    lines = read_lines(spark, path, keep_raw=True)
    return (lines.groupBy(folder_day(F.col("file_path")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.octet_length("raw")).cast("bigint").alias("n_bytes"))
            .orderBy("day"))


def lines_per_key(spark: SparkSession, input_path: str, k: int = 10) -> DataFrame:
    """``file_path, line_no, key, cnt, value``: up to ``k`` lines of every key, and its line count.

    A key keeps the lines whose ``file_path:line_no`` have the smallest SHA-256
    digests, so the choice is the same in every run, and new files never bring
    back a line left out before. Each task passes on at most ``k`` lines of a key.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    lines = read_numbered_lines(spark, input_path)
    place = F.concat("file_path", F.lit(":"), F.col("line_no").cast("string"))
    keyed = keyed_lines(lines, keep=("file_path", "line_no", "value")).withColumn("digest", F.sha2(place, 256))
    nth = F.row_number().over(Window.partitionBy("key").orderBy("digest"))
    chosen = keyed.withColumn("nth", nth).where(F.col("nth") <= k)
    counts = count_by_key(keyed_lines(read_lines(spark, input_path)))
    return chosen.join(counts, "key").select("file_path", "line_no", "key", "cnt", "value")


def sample_lines_per_key(spark: SparkSession, input_path: str, output_path: str, k: int = 10) -> DataFrame:
    """Write up to ``k`` lines of every key as a small record folder; return ``lines_per_key``.

    A line with fewer than 8 fields fails the job before anything is written. The
    returned rows are kept for the caller, who releases them.
    """
    _refuse(spark, output_path)
    chosen = keep(lines_per_key(spark, input_path, k), tag=output_path)
    _write_places(chosen, output_path)
    return chosen


def product_records(spark: SparkSession, input_path: str) -> DataFrame:
    """Every line as a typed record with its place; a line with fewer than 8 fields fails the job.

    A field that does not parse becomes null and never drops its line.
    """
    records = checked_fields(read_numbered_lines(spark, input_path), RECORD_WIDTH)
    field = F.col("fields").getItem
    return records.select(
        "file_path", "line_no", field(0).alias("record_id"), event_time(field(1)).alias("event_time"),
        field(2).alias("store"), parse_weight(field(3)).alias("quantity"), parse_price(field(4)).alias("price"),
        field(5).alias("channel"), field(6).alias("product"), field(7).alias("kind"),
        F.slice("fields", RECORD_WIDTH + 1, F.greatest(F.size("fields") - RECORD_WIDTH, F.lit(0))).alias("notes"))


def load_product_records(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Write ``product_records`` as a new Parquet table and read it back."""
    write_table(product_records(spark, input_path), table_path)
    return spark.read.parquet(table_path)


def _refuse(spark: SparkSession, output_path: str) -> None:
    if exists(spark, output_path):
        raise OutputExistsError(f"PATH_ALREADY_EXISTS: output folder {output_path} already exists")
