"""Final counts per event day, published once, while record files keep arriving.

An event day closes some days after its end. Lines from files that are older
than the closing count; all others are late and set aside with their file and
line number, as are lines without an event day. A day is published when the first file
from after its closing has been read, and does not change afterwards.

Below the table's folder, each micro-batch adds to

- ``open``: its counts, per event day and batch;
- ``aside``: its late and undated lines;
- ``final``: the sums of the days that it closes.

A batch repeated after a failure writes the same rows again. The time of a file is
the time it was last modified, and files are read in that order. No state grows in
the query, and closing a day reads that day alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytally.fs import child_names
from keytally.functions.fields import nth_field
from keytally.operators.records import keyed_lines
from keytally.plans.days import event_day
from keytally.reuse import keep, release
from keytally.streaming.file_counts import watch_lines
from keytally.streaming.numbering import numbered, placed

DAYS_OPEN = 3
SCHEMA = "event_day DATE, key STRING, cnt BIGINT"
ASIDE_SCHEMA = "file_path STRING, line_no BIGINT, event_day DATE, value STRING"


def _closing(day: Column, days_open: int) -> Column:
    """The Unix second at which an event day closes, in UTC."""
    return (F.unix_date(day).cast("bigint") + 1 + days_open) * 86400


def _days(spark: SparkSession, folder: str) -> list[dt.date]:
    return [dt.date.fromisoformat(name.removeprefix("event_day=")) for name in child_names(spark, folder)
            if name.startswith("event_day=")]


def _add(rows: DataFrame, folder: str, *partitions: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(folder))


def day_closer(table_path: str, days_open: int = DAYS_OPEN):
    """foreachBatch function that counts a batch of lines and publishes the days it closes."""
    counting, aside, final = (f"{table_path.rstrip('/')}/{name}" for name in ("open", "aside", "final"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id).cast("bigint").alias("batch_id")
        # Days that this batch itself closed before a failure are still open to it.
        closed = [day for day in _days(spark, final) if any(
            int(name.removeprefix("batch_id=")) < batch_id
            for name in child_names(spark, f"{final}/event_day={day.isoformat()}") if name.startswith("batch_id="))]
        day = event_day(nth_field("value", ",", 1))
        counts_in = (F.col("seconds") < _closing(F.col("event_day"), days_open)) & ~F.col("event_day").isin(closed)
        rows = keep(keyed_lines(
            placed(batch), keep=("file_path", "_uri", "_start", "_place", "value", "seconds")).withColumn(
            "event_day", day).withColumn("in_time", F.coalesce(counts_in, F.lit(False))), materialize=True)
        try:
            _add(rows.where("in_time").groupBy("event_day", "key").agg(F.count(F.lit(1)).alias("cnt"))
                 .select("key", "cnt", "event_day", number), counting, "event_day", "batch_id")
            _add(numbered(rows.where("NOT in_time"), rows).select("file_path", "line_no", "event_day", "value", number),
                 aside, "batch_id")
            newest = rows.agg(F.max("seconds")).first()[0]
        finally:
            release(rows)
        reached = dt.date(1970, 1, 1) + dt.timedelta(days=(newest or 0) // 86400 - 1 - days_open)
        closing = [f"{counting}/event_day={day.isoformat()}" for day in _days(spark, counting)
                   if day <= reached and day not in closed]
        if closing:
            counts = spark.read.schema(f"{SCHEMA}, batch_id BIGINT").option("basePath", counting).parquet(*closing)
            _add(counts.groupBy("event_day", "key").agg(F.sum("cnt").alias("cnt")).select(
                "key", "cnt", "event_day", number), final, "event_day", "batch_id")

    return apply


def start_closing_days(spark: SparkSession, folder: str, table_path: str, checkpoint_path: str,
                       days_open: int = DAYS_OPEN, files_per_batch: int | None = None) -> StreamingQuery:
    """Publish the field-pair counts of event days as they close; a short line fails the query."""
    lines = watch_lines(spark, folder, files_per_batch).withColumn("seconds", F.unix_seconds("_time"))
    return (lines.writeStream.foreachBatch(day_closer(table_path, days_open))
            .option("checkpointLocation", checkpoint_path).start())


def _read(spark: SparkSession, folder: str, partition: str, schema: str) -> DataFrame:
    if not any(name.startswith(partition) for name in child_names(spark, folder)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(folder).drop("batch_id")


def read_closed_days(spark: SparkSession, table_path: str) -> DataFrame:
    """``event_day, key, cnt`` of all published days."""
    return _read(spark, f"{table_path.rstrip('/')}/final", "event_day=", SCHEMA).select("event_day", "key", "cnt")


def read_lines_aside(spark: SparkSession, table_path: str) -> DataFrame:
    """``file_path, line_no, event_day, value`` of late and undated lines."""
    return _read(spark, f"{table_path.rstrip('/')}/aside", "batch_id=", ASIDE_SCHEMA)
