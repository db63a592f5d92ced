"""Keep rows that one job reads more than once.

Spark recognises cached data by plan: a later DataFrame with an equal plan
(for example the same folder read again after its files changed) would be
served the old rows. ``keep`` therefore adds a condition on a literal unique
to the call (always true; the optimizer drops it from execution) before
caching, so only the DataFrame returned here, and plans built on it, read the
kept rows.

Kept rows live in executor memory, spilling to disk; if an executor is lost,
Spark recomputes its part from lineage. Jobs that chain many steps (the daily
replay) cut lineage by writing each step as a table instead.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep(df: DataFrame, tag: str | None = None, materialize: bool = False) -> DataFrame:
    """A DataFrame over the same rows, computed once.

    ``tag`` names what the rows are kept for (an output path, say); a random
    part is added so that no other call can match. ``materialize`` computes
    the rows now. Call ``release`` on the result when done.
    """
    label = f"{tag or ''}#{uuid.uuid4().hex}"
    kept = df.where(F.lit(label) == F.lit(label)).persist(StorageLevel.MEMORY_AND_DISK)
    if materialize:
        kept.count()
    return kept


def release(df: DataFrame) -> None:
    """Drop the cached rows of a DataFrame returned by ``keep``."""
    df.unpersist()
