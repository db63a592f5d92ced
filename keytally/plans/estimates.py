"""Approximate answers for folders too large to count exactly, or to count often.

Each job reads, validates and keys the lines exactly as the count job does, so
a short line still fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.operators.counting import count_by_key
from keytally.operators.sketches import (
    HLL_LG_K,
    distinct_sketch,
    frequent_candidates,
    sketch_estimate,
)
from keytally.operators.records import keyed_lines
from keytally.plans.counts import field_pair_counts, keyed_records
from keytally.plans.days import folder_day, in_day_folder
from keytally.sources.text import read_numbered_lines


def approx_distinct_keys(spark: SparkSession, input_path: str,
                         lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: exact ``n_lines`` and an HLL estimate ``n_keys_est`` of distinct keys.

    With ``lg_k = 14`` the standard error is about 0.8%, so the estimate is
    within 5% of the exact count far more often than 99 runs in 100.
    """
    keyed = keyed_records(spark, input_path)
    return keyed.agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                     sketch_estimate(distinct_sketch(keyed, "key", lg_k)).alias("n_keys_est"))


def key_sketches(spark: SparkSession, input_path: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: ``n_lines`` and the serialized HLL ``sketch`` of the keys, for combining."""
    keyed = keyed_records(spark, input_path)
    return keyed.agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                     distinct_sketch(keyed, "key", lg_k).alias("sketch"))


def combine_key_sketches(parts: DataFrame) -> DataFrame:
    """Combine rows of ``key_sketches`` into the estimate of their union."""
    return parts.agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                     sketch_estimate(F.hll_union_agg("sketch", True)).alias("n_keys_est"))


def approx_heavy_hitters(spark: SparkSession, input_path: str, threshold: float = 0.01,
                         error: float = 0.001) -> DataFrame:
    """``key, cnt_est`` of every key with at least ``threshold`` of the lines.

    One pass fills a frequent-items sketch with a bounded number of counters
    per task (merged across tasks) and counts the lines ``n``. ``cnt_est`` is
    never below a key's count and at most ``error * n`` above it, so the cut
    loses no key at the threshold and lets none in from below
    ``(threshold - error) * n``.
    """
    if not 0 < error < threshold <= 1:
        raise ValueError("need 0 < error < threshold <= 1")
    frequent = frequent_candidates(keyed_records(spark, input_path), threshold, error)
    return (frequent.where(F.col("cnt_est") >= F.lit(threshold) * F.col("n"))
            .select("key", "cnt_est").orderBy(F.col("cnt_est").desc(), F.col("key").asc()))


def sample_counts(spark: SparkSession, input_path: str, fraction: float = 0.01,
                  seed: int = 42) -> DataFrame:
    """``key, sampled, cnt_est`` from a Bernoulli sample of the lines.

    A line is drawn by a hash of the seed, its file and its position, so the
    same seed and input give the same sample however Spark splits the files.
    Every line is validated, so a short one fails the job whether or not it is
    drawn.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    keyed = keyed_lines(read_numbered_lines(spark, input_path), keep=("file_path", "line_no"))
    place = F.pmod(F.xxhash64(F.lit(seed), "file_path", "line_no"), F.lit(1 << 53))
    # One condition on the key and the draw: as two, the draw could be applied
    # first, and the width of undrawn lines would never be checked.
    sampled = keyed.where(F.when(F.col("key").isNotNull(), place < F.lit(int(fraction * (1 << 53)))))
    return (count_by_key(sampled, name="sampled")
            .select("key", "sampled", (F.col("sampled") / F.lit(fraction)).alias("cnt_est"))
            .orderBy("key"))


QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)


def approx_count_quantiles(spark: SparkSession, input_path: str,
                           quantiles: Sequence[float] = QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """``q, cnt_q``: quantiles of the per-key counts, to gauge key skew.

    ``percentile_approx`` keeps a mergeable quantile summary per task with rank
    error about ``1/accuracy``; ``q = 1.0`` is the exact maximum.
    """
    counts = field_pair_counts(spark, input_path)
    inner = [q for q in quantiles if q < 1.0]
    aggs = [F.max("cnt").alias("q_max")]
    if inner:
        aggs.append(F.percentile_approx("cnt", list(inner), accuracy).alias("q_inner"))
    summary = counts.agg(*aggs)
    pairs = [F.struct(F.lit(float(q)).alias("q"),
                      F.col("q_inner").getItem(i).cast("bigint").alias("cnt_q"))
             for i, q in enumerate(inner)]
    if 1.0 in quantiles:
        pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("q_max").cast("bigint").alias("cnt_q")))
    return (summary.select(F.explode(F.array(*pairs)).alias("p"))
            .select("p.q", "p.cnt_q").where(F.col("cnt_q").isNotNull()).orderBy("q"))


def approx_distinct_keys_by_day(spark: SparkSession, input_path: str,
                                lg_k: int = HLL_LG_K) -> DataFrame:
    """Per ``dt=`` day: lines, estimated distinct keys, and distinct keys to date.

    One HLL sketch per day is built in a single aggregation (partial sketches
    merge across tasks). ``n_keys_to_date_est`` unions the sketches of all days
    up to the row's day, so distinct keys over any range of days come from the
    day sketches, without reading the lines again. The running union walks one
    row per day, a table bounded by the calendar.
    """
    keyed = keyed_records(spark, input_path, path_filter=in_day_folder, keep=("file_path",))
    per_day = (keyed.select(folder_day(F.col("file_path")).alias("day"), "key")
               .where(F.col("day").isNotNull())
               .groupBy("day")
               .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"),
                    distinct_sketch(keyed, "key", lg_k).alias("sketch")))
    to_date = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_day.select("day", "n_lines",
                           sketch_estimate(F.col("sketch")).alias("n_keys_est"),
                           sketch_estimate(F.hll_union_agg("sketch", True).over(to_date))
                           .alias("n_keys_to_date_est"))
            .orderBy("day"))
