"""Keep counts up to date while files keep arriving in a watched folder.

Design (Structured Streaming):

- source: the text file source over the watched folder, recursive, oldest
  files first. Hidden names (``_``/``.``, including ``.…inprogress``) are never
  picked up; each file is read exactly once, tracked in the query's
  checkpoint, so a stopped query resumes where it stopped after a restart;
- publishing: each micro-batch adds its own counts to a table of changes
  (``keytally.streaming.change_log``), from which readers get the full table. A
  batch replayed after a failure writes the same changes again, so each file
  counts once. No state grows in the query.

Validation is the count job's: a short line fails the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytally.errors import MALFORMED_LINE_MARKER
from keytally.functions.fields import count_fields, has_min_fields
from keytally.functions.utf8 import decoded
from keytally.operators.records import RECORD_WIDTH, keyed_lines
from keytally.sources.results import parse_result_line
from keytally.sources.text import HIDDEN_COMPONENT, relative_path, uri_prefixes
from keytally.streaming.change_log import change_writer
from keytally.streaming.numbering import numbered, placed


#: A century: no file is too old to be read.
MAX_FILE_AGE = "36500d"


def watch_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Streaming ``file_path, value`` (plus file metadata) of files arriving in ``folder``.

    Files whose modification time lies more than ``max_file_age`` behind the
    newest one are never read. A shorter age lets the query forget the names of
    older files, at the price of losing files that arrive later than that.
    """
    reader = (spark.readStream.format("text").option("recursiveFileLookup", "true")
              .option("latestFirst", "false").option("maxFileAge", max_file_age))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    raw = reader.load(folder)
    rel = relative_path(F.col("_metadata.file_path"), uri_prefixes(spark, folder))
    return raw.select(rel.alias("file_path"),
                      F.col("_metadata.file_path").alias("_uri"),
                      F.col("_metadata.file_block_start").alias("_start"),
                      F.col("_metadata.file_modification_time").alias("_time"),
                      decoded("value").alias("value"),
                      F.col("value").alias("_raw")).where(~F.col("file_path").rlike(HIDDEN_COMPONENT))


def _start(rows: DataFrame, table_path: str, checkpoint_path: str, name: str | None) -> StreamingQuery:
    """Keep the sums of ``cnt`` per ``key`` of streamed rows in a table of changes."""
    writer = (rows.writeStream.foreachBatch(change_writer(table_path))
              .option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _ones(keyed: DataFrame) -> DataFrame:
    return keyed.select("key", F.lit(1).cast("bigint").alias("cnt"))


def start_field_pair_counts(spark: SparkSession, folder: str, table_path: str,
                            checkpoint_path: str, files_per_batch: int | None = None,
                            name: str | None = None) -> StreamingQuery:
    """Running ``key, cnt`` of all lines of arrived files."""
    lines = watch_lines(spark, folder, files_per_batch)
    return _start(_ones(keyed_lines(lines)), table_path, checkpoint_path, name)


def start_merged_results(spark: SparkSession, folder: str, table_path: str,
                         checkpoint_path: str, files_per_batch: int | None = None,
                         name: str | None = None) -> StreamingQuery:
    """Running ``key, cnt`` sums over arriving ``key<TAB>count`` result files."""
    lines = watch_lines(spark, folder, files_per_batch)
    parsed = parse_result_line(F.col("value"))
    message = F.concat(F.lit(f"{MALFORMED_LINE_MARKER}: bad result line in "),
                       F.col("file_path"))
    cnt = F.when(parsed["cnt"].isNotNull(), parsed["cnt"]).otherwise(F.raise_error(message))
    return _start(lines.select(parsed["key"].alias("key"), cnt.alias("cnt")), table_path, checkpoint_path, name)


def start_feed_quarantine(spark: SparkSession, folder: str, table_path: str,
                          quarantine_path: str, checkpoint_path: str,
                          files_per_batch: int | None = None,
                          min_fields: int = RECORD_WIDTH) -> tuple[StreamingQuery, StreamingQuery]:
    """Count good lines of arriving files and quarantine short ones, both exactly once.

    Two queries over the same folder, each with its own checkpoint: the
    running counts of lines with at least ``min_fields`` fields, and the short
    lines with their file and line number, written per batch as partition
    ``batch_id=N`` of the quarantine table (replays rewrite the same rows).
    """
    lines = watch_lines(spark, folder, files_per_batch)
    good = lines.where(has_min_fields("value", ",", min_fields))
    counting = _start(_ones(keyed_lines(good, min_fields=min_fields)), table_path, checkpoint_path.rstrip("/") + "/counts", None)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        rows = placed(batch)
        short = (numbered(rows.where(~has_min_fields("value", ",", min_fields)), rows)
                 .select("file_path", "line_no", count_fields("value", ",").alias("n_fields"),
                         F.col("value").alias("line")))
        (short.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(quarantine_path))

    quarantining = (lines.writeStream.foreachBatch(quarantine)
                    .option("checkpointLocation", checkpoint_path.rstrip("/") + "/quarantine")
                    .start())
    return counting, quarantining


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return (spark.read.parquet(quarantine_path).drop("batch_id")
            .orderBy("file_path", "line_no"))
