"""Line numbers for streamed files.

Inside ``foreachBatch`` the micro-batch is a static DataFrame whose partitions
still hold the lines of each file split in file order, without gaps. So a
line's place in its partition, less that of the first line of its split, is its
place in the split. One aggregate over the batch gives the first place and the
number of lines of every split; only the rows that need a number meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def placed(batch: DataFrame) -> DataFrame:
    """Add ``_place``, which grows by one from line to line; before any filter or shuffle of the batch."""
    return batch.withColumn("_place", F.monotonically_increasing_id())


def numbered(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to some ``rows`` of ``lines``, which hold all ``_uri, _start, _place`` of a micro-batch."""
    splits = lines.groupBy("_uri", "_start").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_uri").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_uri", "_start", (F.coalesce(F.sum("_n").over(before), F.lit(0))
                                               - F.col("_first") + 1).alias("_offset"))
    return rows.join(offsets, ["_uri", "_start"]).withColumn("line_no", F.col("_place") + F.col("_offset"))
