"""Per-key aggregation, ordering and ranking.

Aggregations are plain ``groupBy().agg()``: Spark adds a partial aggregate
before the shuffle, so a hot key costs one row per map task, not one per line,
and no group is ever collected into one task. Orderings compare strings by
their UTF-8 bytes (Spark's default binary collation), so ``10*x`` sorts before
``2*x`` and full-width letters after ASCII.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str | Sequence[str] = "key",
                 name: str = "cnt") -> DataFrame:
    """Lines per key, duplicates included, as BIGINT."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, value: str | Column, key: str | Sequence[str] = "key",
               name: str = "total") -> DataFrame:
    """64-bit sum of ``value`` per key; NULL when every value of the key is NULL."""
    keys = [key] if isinstance(key, str) else list(key)
    value = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.sum(value.cast("bigint")).alias(name))


def sort_by_key(df: DataFrame, key: str | Sequence[str] = "key") -> DataFrame:
    """Global order by the key's bytes (range-partitioned, sorted in parallel)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[F.col(k).asc() for k in keys])


def top_k(counts: DataFrame, k: int, key: str = "key", cnt: str = "cnt") -> DataFrame:
    """The ``k`` largest counts, ties by key bytes, with gap-free ranks 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k then one merge of at
    most ``k`` rows per partition, so the ranking window below sees only the
    ``k`` winners.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    best = counts.orderBy(F.col(cnt).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(cnt).desc(), F.col(key).asc()))
    return best.select(rank.cast("int").alias("rank"), key, cnt).orderBy("rank")


def total(df: DataFrame, column: str | None = None) -> Column:
    """A scalar subquery: the row count, or the sum of ``column``, of ``df``."""
    agg = F.count(F.lit(1)) if column is None else F.sum(column)
    return df.select(F.coalesce(agg, F.lit(0)).cast("bigint")).scalar()


def hot_keys(counts: DataFrame, threshold: float, key: str = "key",
             cnt: str = "cnt") -> DataFrame:
    """Keys holding at least ``threshold`` of all counted lines, with their share.

    The total comes from a scalar subquery over the same counts, so no count
    table is broadcast or joined.
    """
    n = total(counts, cnt)
    return (counts.where(F.col(cnt) >= F.lit(threshold) * n)
            .select(key, cnt, (F.col(cnt) / n).cast("double").alias("share"))
            .orderBy(F.col(cnt).desc(), F.col(key).asc()))


def width_histogram(records: DataFrame) -> DataFrame:
    """Lines per number of fields, ordered by the number of fields."""
    return (records.groupBy(F.col("n_fields").cast("int").alias("n_fields"))
            .agg(F.count(F.lit(1)).alias("cnt")).orderBy("n_fields"))


def empty_field_profile(records: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Per field position, how many lines leave it empty; one pass over the lines."""
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    for p in positions:
        aggs.append(F.count(F.when(F.col("fields").getItem(p) == "", 1)).alias(f"e{p}"))
    wide = records.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(p).cast("int").alias("position"), F.col(f"e{p}").alias("n_empty"))
        for p in positions]))
    return (wide.select(stacked.alias("s"), "n_lines")
            .select("s.position", "s.n_empty", "n_lines").orderBy("position"))


def distinct_lines_per_key(keyed: DataFrame) -> DataFrame:
    """All lines and distinct whole lines per key.

    Spark plans the distinct count as an aggregate on (key, line) followed by a
    partial-then-final aggregate on key, so a hot key with many distinct lines
    is spread over tasks by its lines first.
    """
    return (keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_distinct("value").alias("distinct_lines")))


def key_collisions(pairs: DataFrame) -> DataFrame:
    """Keys produced by more than one distinct (f6, f7) pair, with line counts."""
    per_pair = pairs.groupBy("key", "f6", "f7").agg(F.count(F.lit(1)).alias("n"))
    return (per_pair.groupBy("key")
            .agg(F.count(F.lit(1)).cast("int").alias("n_pairs"), F.sum("n").alias("cnt"))
            .where(F.col("n_pairs") > 1))
