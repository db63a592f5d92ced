"""Count jobs over line items rendered as comma-delimited text.

Line items are rendered as nine-field lines (see
``keytally.sources.tables.lineitem_fields``), written as text files, and then
counted by the unchanged count job, so the whole text path is exercised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.plans.counts import count_field_pairs, sum_field_pairs
from keytally.sources.tables import lineitem_fields, render_lines

# What the count over rendered line items computes, in SQL over the table
# itself: the key is part key, '*', return flag, with NULL rendered empty.
COUNT_BY_PART_FLAG_SQL = """
SELECT coalesce(CAST(l_partkey AS VARCHAR), '') || '*' || coalesce(l_returnflag, '') AS key,
       count(*) AS cnt
FROM lineitem
GROUP BY 1
ORDER BY 1
"""

# The quantity sum over rendered line items: the quantity truncated toward
# zero is the weight; NULL quantities render empty and carry none.
SUM_QUANTITY_BY_PART_FLAG_SQL = """
SELECT coalesce(CAST(l_partkey AS VARCHAR), '') || '*' || coalesce(l_returnflag, '') AS key,
       CAST(sum(CAST(trunc(l_quantity) AS BIGINT)) AS BIGINT) AS total
FROM lineitem
GROUP BY 1
ORDER BY 1
"""


def render_lineitem_text(lineitem: DataFrame, lines_path: str) -> None:
    """Write line items as nine-field comma lines into a new text folder."""
    render_lines(lineitem, lineitem_fields(lineitem)).write.mode("errorifexists").text(lines_path)


def count_lineitem_part_flag(spark: SparkSession, lineitem: DataFrame, lines_path: str,
                             output_path: str) -> DataFrame:
    """Render, then count per part key and return flag; ``key, cnt`` in key order."""
    render_lineitem_text(lineitem, lines_path)
    return count_field_pairs(spark, lines_path, output_path)


def sum_lineitem_quantity_by_part_flag(spark: SparkSession, lineitem: DataFrame,
                                       lines_path: str, output_path: str) -> DataFrame:
    """Render, then sum the quantity field per part key and return flag."""
    render_lineitem_text(lineitem, lines_path)
    return sum_field_pairs(spark, lines_path, output_path)


def label_part_counts(counts: DataFrame, part: DataFrame) -> DataFrame:
    """``key, cnt, p_name, p_brand``: counts per part key and flag with the part's name and brand.

    A key's part is its text before the first ``*``; it must equal the part key
    as a plain decimal number. Keys without a known part stay, with nulls.
    """
    named = part.select(F.col("p_partkey").cast("string").alias("p"), "p_name", "p_brand")
    return counts.join(named, F.substring_index("key", "*", 1) == F.col("p"), "left").select(
        "key", "cnt", "p_name", "p_brand")
