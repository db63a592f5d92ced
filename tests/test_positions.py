"""Paths and line numbers in folders of mixed files, and jobs that rely on them."""

from __future__ import annotations

import os

import pytest

from keytally.plans.counts import count_field_pairs, count_field_pairs_per_file
from keytally.plans.days import replay_daily_updates
from keytally.plans.estimates import sample_counts
from keytally.sources import text
from keytally.streaming.file_counts import watch_lines
from tests.conftest import write_file

LINE = b"0,1,2,3,4,5,a,b\n"


@pytest.mark.parametrize("most_broadcast", [1_000_000, 0])
def test_line_numbers_beside_a_large_file(spark, tmp_path, monkeypatch, most_broadcast):
    monkeypatch.setattr(text, "_MAX_BROADCAST_OFFSETS", most_broadcast)
    sizes = {"large.csv": 600_000, **{f"small-{n}.csv": 70_000 for n in range(5)}}
    for name, lines in sizes.items():
        write_file(tmp_path / "in" / name, b"".join(b"%039d\n" % (at + 1) for at in range(lines)))
    numbered = text.read_numbered_lines(spark, str(tmp_path / "in"))
    assert numbered.where("line_no != cast(value as bigint)").count() == 0
    assert {row.file_path: row["count"] for row in numbered.groupBy("file_path").count().collect()} == sizes


def test_same_names_below_a_glob_stay_apart(spark, tmp_path):
    write_file(tmp_path / "in" / "host-1" / "p q.csv", LINE)
    write_file(tmp_path / "in" / "host-2" / "p q.csv", LINE * 2)
    rows = count_field_pairs_per_file(spark, str(tmp_path / "in" / "host-*")).collect()
    assert [tuple(row) for row in rows] == [("host-1/p q.csv", "a*b", 1), ("host-2/p q.csv", "a*b", 2)]


def test_relative_path_is_taken_from_the_start_of_the_uri(spark):
    uri = spark.createDataFrame([("hdfs://data/data/dt=2026-08-01/a.csv",)], ["uri"])
    path = text.relative_path(uri.uri, ("hdfs://data/data/",))
    assert uri.select(path).first()[0] == "dt=2026-08-01/a.csv"


def test_killed_replay_round_is_written_again(spark, tmp_path):
    for day, lines in (("01", 1), ("02", 2)):
        write_file(tmp_path / "in" / f"dt=2026-08-{day}" / "a.csv", LINE * lines)
    work = tmp_path / "work"
    replay_daily_updates(spark, str(tmp_path / "in"), str(work))
    os.remove(work / "round=2026-08-02" / "_SUCCESS")
    for _ in range(2):
        rows = replay_daily_updates(spark, str(tmp_path / "in"), str(work)).collect()
        assert [tuple(row) for row in rows] == [("a*b", 3)]


def test_sample_does_not_depend_on_splits(spark, tmp_path):
    write_file(tmp_path / "in" / "a.csv", b"".join(b"0,1,2,3,4,5,k%d,b\n" % (at % 50) for at in range(20_000)))
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    for size in (saved, "20000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sample_counts(spark, str(tmp_path / "in"), 0.1).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
    assert samples[0] == samples[1]
    assert 1700 < sum(row.sampled for row in samples[0]) < 2300


def test_stream_reads_files_of_any_age(spark, tmp_path):
    write_file(tmp_path / "in" / "new.csv", LINE)
    options = {"checkpointLocation": str(tmp_path / "checkpoint")}

    def run():
        query = (watch_lines(spark, str(tmp_path / "in")).writeStream.format("parquet").options(**options)
                 .trigger(availableNow=True).start(str(tmp_path / "out")))
        query.awaitTermination()

    run()
    old = write_file(tmp_path / "in" / "old.csv", LINE * 2)
    os.utime(old, (os.path.getmtime(old) - 9 * 86400,) * 2)
    run()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_narrow_records_need_only_their_positions(spark, tmp_path):
    write_file(tmp_path / "in" / "a.csv", b"x,y\nx,y\n")
    rows = count_field_pairs(spark, str(tmp_path / "in"), positions=(0, 1)).collect()
    assert [tuple(row) for row in rows] == [("x*y", 2)]
