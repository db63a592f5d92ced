"""Write and read back ``key<TAB>value`` text result folders.

Lines carry no header, quoting or escaping; a key may hold a tab, so readers
split at the last tab. Output is in key byte order: rows are range-partitioned
and sorted in parallel, and the part files, taken in name order, hold the lines
in order. ``single_file`` keeps the sort parallel and only funnels the sorted
partitions, in order, into one writer task.

An existing output folder is refused and left untouched (Spark's
``errorifexists`` mode checks before any task runs); a failed job leaves no
``_SUCCESS`` marker and no committed part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.errors import OutputExistsError, reraise_job_errors
from keytally.fs import exists
from keytally.reuse import keep, release
from keytally.sources.results import parse_result_line
from keytally.sources.text import read_lines


def kv_lines(df: DataFrame, key: str = "key", value: str = "cnt") -> DataFrame:
    """``value`` column holding ``key<TAB>value``; NULL values write as nothing."""
    text = F.coalesce(F.col(value).cast("string"), F.lit(""))
    return df.select(F.concat(F.col(key), F.lit("\t"), text).alias("value"))


def write_kv_text(df: DataFrame, path: str, key: str = "key", value: str = "cnt",
                  single_file: bool = False) -> DataFrame:
    """Sort by key bytes, write ``key<TAB>value`` lines to a new folder, return the rows.

    The sorted rows are kept (memory, spilling to disk) while they are
    written, and returned: they are exactly what was written, in key order,
    without reading the folder back. Pass the result to
    ``keytally.reuse.release`` when done with it.

    With ``single_file`` the range-partitioned sort runs first on all tasks;
    one writer task then streams the kept, sorted partitions in order.
    Coalescing the sort directly would run every partition's sort inside that
    one task.
    """
    with reraise_job_errors():
        if single_file:
            _refuse_existing(df, path)
        ordered = keep(df.orderBy(F.col(key).asc()), tag=path, materialize=single_file)
        try:
            if single_file:
                kv_lines(ordered.coalesce(1), key, value).write.mode("errorifexists").text(path)
            else:
                kv_lines(ordered, key, value).write.mode("errorifexists").text(path)
        except BaseException:
            release(ordered)
            raise
    return ordered


def _refuse_existing(df: DataFrame, path: str) -> None:
    """Fail before any work when the output folder exists, as the writer would."""
    if exists(df.sparkSession, path):
        raise OutputExistsError(f"PATH_ALREADY_EXISTS: output folder {path} already exists")


def read_kv_text(spark: SparkSession, path: str, value: str = "cnt") -> DataFrame:
    """Read a result folder back as ``key, <value>`` (empty value -> NULL), key order."""
    lines = read_lines(spark, path)
    parsed = parse_result_line(F.col("value"))
    count_text = F.substring_index(F.col("value"), "\t", -1)
    number = F.when(count_text == "", F.lit(None).cast("bigint")).otherwise(
        count_text.try_cast("bigint"))
    return (lines.select(parsed["key"].alias("key"), number.alias(value))
            .orderBy("key"))
