"""Profiles of a record folder: single aggregations over the checked records.

Widths, empty fields, frequent and top keys, per-key distinct lines and key
collisions, each computed with the count job's reading and validation rules.
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keytally.operators.counting import (
    count_by_key,
    distinct_lines_per_key,
    empty_field_profile,
    hot_keys,
    key_collisions,
    top_k,
    width_histogram,
)
from keytally.functions.fields import has_min_fields, nth_field
from keytally.operators.records import RECORD_WIDTH, checked_fields, field_counts, keyed_lines
from keytally.plans.counts import field_pair_counts
from keytally.sources.text import read_lines


def field_count_histogram(spark: SparkSession, input_path: str) -> DataFrame:
    """``n_fields, cnt``: how many lines have each number of fields; nothing is rejected."""
    return width_histogram(field_counts(read_lines(spark, input_path)))


def empty_fields(spark: SparkSession, input_path: str,
                 min_fields: int = RECORD_WIDTH) -> DataFrame:
    """``position, n_empty, n_lines`` for the required positions of checked lines."""
    lines = read_lines(spark, input_path)
    records = checked_fields(lines, min_fields).select("fields")
    return empty_field_profile(records, list(range(min_fields)))


def frequent_keys(spark: SparkSession, input_path: str, threshold: float = 0.01) -> DataFrame:
    """``key, cnt, share`` of keys holding at least ``threshold`` of all lines."""
    return hot_keys(field_pair_counts(spark, input_path), threshold)


def top_keys(spark: SparkSession, input_path: str, k: int = 100) -> DataFrame:
    """``rank, key, cnt`` of the ``k`` most frequent keys, ties by key bytes."""
    return top_k(field_pair_counts(spark, input_path), k)


def count_product_codes(spark: SparkSession, input_path: str, position: int = 6) -> DataFrame:
    """``key, cnt`` per single field, still requiring full-width records."""
    keyed = keyed_lines(read_lines(spark, input_path), positions=(position,))
    return count_by_key(keyed).orderBy("key")


def distinct_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """``key, cnt, distinct_lines``: all lines and distinct decoded lines per key."""
    keyed = keyed_lines(read_lines(spark, input_path), keep=("value",))
    return distinct_lines_per_key(keyed).orderBy("key")


def collisions(spark: SparkSession, input_path: str) -> DataFrame:
    """``key, n_pairs, cnt`` for keys produced by more than one (f6, f7) pair."""
    keyed = keyed_lines(read_lines(spark, input_path), keep=("value",))
    pairs = keyed.select("key", nth_field("value", ",", 6).alias("f6"),
                         nth_field("value", ",", 7).alias("f7"))
    return key_collisions(pairs).orderBy("key")


@F.arrow_udf(StringType())
def _compatible(keys: pa.Array) -> pa.Array:
    """The Unicode compatibility form (NFKC) of each text; nulls stay."""
    # Arrow's own function leaves accents apart from their letters.
    return pa.array([key if key is None else normalize("NFKC", key) for key in keys.to_pylist()], pa.string())


def split_keys(spark: SparkSession, input_path: str) -> DataFrame:
    """``plain, key, cnt, n_keys, plain_cnt`` of keys that share their plain form with another.

    The plain form is a key's NFKC form without spaces and tabs and with A to Z
    in lower case. It is made for distinct keys only, and Python sees just those
    with characters beyond ASCII. A group holds the spellings of one key.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    wide = F.when(F.octet_length("key") != F.char_length("key"), F.col("key"))
    plain = F.translate(F.coalesce(_compatible(wide), "key"), letters + " \t", letters.lower())
    same = Window.partitionBy("plain")
    return (field_pair_counts(spark, input_path).withColumn("plain", plain)
            .select("plain", "key", "cnt", F.count(F.lit(1)).over(same).alias("n_keys"),
                    F.sum("cnt").over(same).alias("plain_cnt"))
            .where("n_keys > 1").orderBy("plain", "key"))


def comma_shifted_keys(spark: SparkSession, input_path: str) -> DataFrame:
    """``key, quoted_key, cnt``: keys that a comma inside quotes has shifted, and what they should be.

    In a line with an even number of quotes, a comma with an odd number of them
    before it belongs to its field. ``quoted_key`` is the key under that reading, or
    null if it leaves fewer than 8 fields.
    """
    # Commas inside quotes become line feeds, which no line can hold, and return in the key.
    parts = F.transform(F.split("value", '"', -1), lambda part, place: F.when(
        place % 2 == 1, F.translate(part, ",", "\n")).otherwise(part))
    joined = F.when(F.size(F.split("value", '"', -1)) % 2 == 1, F.array_join(parts, '"')).otherwise(F.col("value"))
    keyed = keyed_lines(read_lines(spark, input_path), keep=("value",)).select(
        "key", F.when(F.col("value").contains('"'), joined).alias("quoted"))
    own = F.translate(F.concat(nth_field("quoted", ",", 6), F.lit("*"), nth_field("quoted", ",", 7)), "\n", ",")
    quoted_key = F.when(F.col("quoted").isNull(), F.col("key")).when(
        has_min_fields("quoted", ",", RECORD_WIDTH), own)
    pairs = keyed.select("key", quoted_key.alias("quoted_key"))
    return count_by_key(pairs.where(~F.col("key").eqNullSafe(F.col("quoted_key"))), ["key", "quoted_key"])
