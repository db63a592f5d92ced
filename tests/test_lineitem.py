"""Line items rendered as text and counted, compared with their SQL in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from keytally.plans.lineitem import (
    COUNT_BY_PART_FLAG_SQL,
    SUM_QUANTITY_BY_PART_FLAG_SQL,
    count_lineitem_part_flag,
    sum_lineitem_quantity_by_part_flag,
)


def _duck(sql: str, table_path: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW lineitem AS SELECT * FROM read_parquet('{table_path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_count_matches_sql(spark, tmp_path, data_dir, scale):
    path = os.path.join(data_dir, scale, "lineitem.parquet")
    items = spark.read.parquet(path)
    rows = count_lineitem_part_flag(spark, items, str(tmp_path / "lines"),
                                    str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == _duck(COUNT_BY_PART_FLAG_SQL, path)
    assert sum(r["cnt"] for r in rows) == items.count()


def test_sum_matches_sql(spark, tmp_path, data_dir):
    path = os.path.join(data_dir, "sf0.001", "lineitem.parquet")
    items = spark.read.parquet(path)
    rows = sum_lineitem_quantity_by_part_flag(spark, items, str(tmp_path / "lines"),
                                              str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == _duck(SUM_QUANTITY_BY_PART_FLAG_SQL, path)


def test_nulls_render_as_empty_fields(spark, tmp_path):
    items = spark.createDataFrame(
        [(1, None, 3, 1, 2.9, "F", None), (1, 7, 3, 1, None, None, "R"),
         (2, 7, 3, 1, -2.5, "O", "R")],
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_linestatus string, l_returnflag string")
    items = items.withColumn("l_shipdate", F.lit(None).cast("timestamp"))
    rows = sum_lineitem_quantity_by_part_flag(spark, items, str(tmp_path / "lines"),
                                              str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == [("*", 2), ("7*R", -2)]
