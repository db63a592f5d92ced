"""A table of counts that a stream keeps current by adding only what changed.

Every micro-batch writes the counts of its own lines, so it costs as much as the
keys it touches, however large the table has become. Its folder
``run=N-N`` is a run of one batch. Whenever eight runs of the same length are complete,
their sums become one run (``run=0-7``, then ``run=0-63``), so a count
is written again only a few times in the life of the table, and readers add up
no more than seven runs of each length.

A batch repeated after a failure writes the same runs again. Shorter runs stay
beside the longer ones that cover them, for readers that have opened them;
whoever owns the table may delete them. A table belongs to one checkpoint.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.fs import child_names, has_success_marker

#: Runs of one length that are merged into the next longer one.
FACTOR = 8

SCHEMA = "key STRING, cnt BIGINT"


def _folder(table_path: str, first: int, last: int) -> str:
    return f"{table_path.rstrip('/')}/run={first}-{last}"


def covering_runs(spark: SparkSession, table_path: str, first: int = 0, last: int | None = None) -> list[str]:
    """The fewest complete runs that hold the batches ``first`` to ``last``, newest first."""
    names = (re.fullmatch(r"run=([0-9]+)-([0-9]+)", name) for name in child_names(spark, table_path))
    runs = sorted(((int(found[2]), -int(found[1])) for found in names if found), reverse=True)
    chosen, before = [], last + 1 if last is not None else None
    for end, start in ((end, -start) for end, start in runs):
        if start >= first and (before is None or end < before):
            folder = _folder(table_path, start, end)
            if has_success_marker(spark, folder):
                chosen.append(folder)
                before = start
    return chosen


def _summed(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(*folders).groupBy("key").agg(F.sum("cnt").alias("cnt"))


def change_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function adding the sums of a batch of ``key, cnt`` to the table."""
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.groupBy("key").agg(F.sum("cnt").alias("cnt")).write.mode("overwrite").parquet(
            _folder(table_path, batch_id, batch_id))
        length = FACTOR
        while (batch_id + 1) % length == 0:
            first = batch_id + 1 - length
            # Only shorter runs: one left by an earlier try at this batch is made anew.
            parts = [folder for at in range(first, batch_id + 1, length // FACTOR)
                     for folder in covering_runs(spark, table_path, at, at + length // FACTOR - 1)]
            _summed(spark, parts).write.mode("overwrite").parquet(_folder(table_path, first, batch_id))
            length *= FACTOR

    return add


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """``key, cnt`` of everything added so far, in key order."""
    return _summed(spark, covering_runs(spark, table_path)).orderBy("key")
