"""Per-day counts kept current as files land, without streaming state.

Files land in ``dt=YYYY-MM-DD`` folders, some of them days late. Each
micro-batch of the file source is handled as a small batch job:

1. count the batch's lines per (day, key) with the count job's rules (a short
   line fails the query);
2. for the days the batch touched only, read the latest published version
   written *before* this batch;
3. add, and write the sums as version ``v=<batch id>`` of those days
   (``day=D/v=N`` partitions, dynamic partition overwrite).

A batch replayed after a failure starts from the same earlier versions and
rewrites the same partitions with the same rows, so every file counts exactly
once. No state grows in the query: a file landing any number of days late
updates its day, and each batch costs in proportion to the days it touches,
not to the whole table. Readers take, per day, the highest version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytally.fs import child_names
from keytally.operators.records import keyed_lines
from keytally.plans.days import folder_day
from keytally.reuse import keep, release
from keytally.streaming.file_counts import watch_lines

TABLE_SCHEMA = "key STRING, cnt BIGINT, day DATE, v BIGINT"


def newest_folders(spark: SparkSession, table_path: str, days: list[dt.date] | None = None,
                   before: int | None = None) -> list[str]:
    """The folder of each day's highest version (optionally below ``before``), found by name."""
    names = ([name for name in child_names(spark, table_path) if name.startswith("day=")]
             if days is None else [f"day={day.isoformat()}" for day in days])
    found = []
    for name in names:
        folder = f"{table_path.rstrip('/')}/{name}"
        versions = [int(version[len("v="):]) for version in child_names(spark, folder)
                    if version.startswith("v=")]
        versions = [version for version in versions if before is None or version < before]
        if versions:
            found.append(f"{folder}/v={max(versions)}")
    return found


def latest_versions(spark: SparkSession, table_path: str, days: list[dt.date] | None = None,
                    before: int | None = None) -> DataFrame:
    """``day, key, cnt`` of each day's highest version; older versions are not opened."""
    folders = newest_folders(spark, table_path, days, before)
    if not folders:
        return spark.createDataFrame([], "day DATE, key STRING, cnt BIGINT")
    return (spark.read.schema(TABLE_SCHEMA).option("basePath", table_path).parquet(*folders)
            .select("day", "key", "cnt"))


def day_version_writer(table_path: str):
    """foreachBatch function adding a micro-batch's per-day counts to the table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Streams run without adaptive execution: sums of few rows would take a task, and
        # a file for each day, per shuffle partition. Each partition is still summed alone.
        tasks = 2 * spark.sparkContext.defaultParallelism
        counts = keep(keyed_lines(batch, keep=("day",)).groupBy("day", "key")
                      .agg(F.count(F.lit(1)).alias("cnt")).coalesce(tasks), materialize=True)
        try:
            days = sorted(r["day"] for r in counts.select("day").distinct().collect())
            if not days:
                return
            earlier = latest_versions(spark, table_path, days, before=batch_id)
            merged = (earlier.unionByName(counts).groupBy("day", "key")
                      .agg(F.sum("cnt").alias("cnt")).coalesce(tasks))
            (merged.withColumn("v", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "v").parquet(table_path))
        finally:
            release(counts)

    return apply


def start_day_counts(spark: SparkSession, folder: str, table_path: str,
                     checkpoint_path: str, files_per_batch: int | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Keep ``table_path`` holding per-day counts of the ``dt=`` folders under ``folder``."""
    lines = watch_lines(spark, folder, files_per_batch)
    lines = lines.withColumn("day", folder_day(F.col("file_path"))).where(
        F.col("day").isNotNull()).select("file_path", "day", "value")
    writer = (lines.writeStream.foreachBatch(day_version_writer(table_path))
              .option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_day_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """``day, key, cnt`` as last published, ordered by day then key bytes."""
    return latest_versions(spark, table_path).orderBy("day", "key")
