"""Blocks of rows: groups of bounded size that share what a job looks up for them.

An operator that needs a corpus-wide fact about every word or window of a text
first reduces each block to its distinct keys, gets the facts for those, and
brings them back to the block. Common keys then cost a row per block instead
of one per occurrence, and no task holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores after it as it takes to differ from all columns."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes in all texts of ``docs``."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_blocks(docs: DataFrame, name: str, total_bytes: int, block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with the number of a block of about ``block_bytes`` of text in column ``name``.

    The number depends on the id and text of a row, so that it comes out the
    same when a task runs again, and rows without an id spread as well.
    """
    blocks = total_bytes // block_bytes + 1
    return docs.withColumn(name, F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))


def looked_up(rows: DataFrame, facts: DataFrame, key: str, common: int = 1000) -> DataFrame:
    """``rows`` with what ``facts`` says about their ``key``.

    ``facts`` has a row per key, and in ``n`` the number of rows with that key. The
    keys that hold over a ``common``-th of all rows, fewer than ``common``, are
    broadcast, so that the rows of none of them meet in one task.
    """
    most = (facts.agg(F.sum("n")).first()[0] or 0) // common
    frequent = F.broadcast(facts.where(F.col("n") > most).drop("n"))
    others = facts.where(F.col("n") <= most).drop("n")
    return rows.join(frequent, key).unionByName(
        rows.join(frequent.select(key), key, "left_anti").join(others, key))
