"""Bounded-memory summaries of key streams (Spark's built-in sketch aggregates).

- Distinct keys: HyperLogLog sketches. Sketches of parts of the input union
  into the sketch of the whole, so estimates can be combined across folders
  or days.
- Frequent keys: the ``approx_top_k`` frequent-items sketch. Each task keeps at
  most ``tracked`` counters and the partial sketches merge; any key's estimate
  is above its count by at most about ``3.5 / tracked`` of the lines and never
  below it, so every key above that share is tracked and ranks high.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14  # 16K registers: about 0.8% standard error


def distinct_sketch(df: DataFrame, column: str = "key", lg_k: int = HLL_LG_K) -> Column:
    """Aggregate expression: an HLL sketch of ``column``."""
    return F.hll_sketch_agg(column, lg_k)


def sketch_estimate(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch).cast("double"), F.lit(0.0))


def frequent_candidates(keys: DataFrame, threshold: float, error: float,
                        column: str = "key") -> DataFrame:
    """A superset of the keys holding at least ``threshold`` of the rows.

    Each has ``cnt_est``, at least its count and at most ``error`` of the rows
    above it, and ``n``, the number of all rows.

    ``tracked`` counters keep the sketch's error under half of ``error``;
    the ``k`` best estimates kept are ten times more than keys can reach the
    threshold, so no qualifying key is cut off by the list length.
    """
    tracked = max(10_000, math.ceil(7 / error))
    k = min(tracked, math.ceil(10 / threshold))
    top = keys.agg(F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("top"),
                   F.count(F.lit(1)).alias("n"))
    return top.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias(column), F.col("t.count").alias("cnt_est"), "n")
