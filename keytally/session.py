"""Session settings the jobs are designed for.

On a cluster the session comes from the platform; ``build_session`` is for
local runs and tests. The settings that matter for the jobs:

- adaptive execution on, so shuffle partitions are coalesced at run time and
  skewed join partitions are split;
- ANSI mode left as configured: every validation the jobs need is explicit;
- ``few_listing_tasks`` while streams read many small files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: The most tasks in which Spark looks up the files of a scan.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "keytally") -> SparkSession:
    """A local session with the settings the jobs assume."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark look up files in two tasks for each core, instead of one for each file.

    A stream looks up the files of every micro-batch again before it reads them. It
    takes this setting from the session while it runs, not only when it starts.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)
