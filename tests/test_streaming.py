"""Streaming counts over a watched folder, across stops and restarts."""

from __future__ import annotations

import os

import pytest

from keytally.plans.counts import count_field_pairs
from keytally.plans.days import count_field_pairs_by_day
from keytally.plans.lines import short_records
from keytally.session import LISTING_TASKS, few_listing_tasks
from keytally.streaming import (
    read_counts,
    read_day_counts,
    read_quarantine,
    start_feed_quarantine,
    start_day_counts,
    start_field_pair_counts,
)
from tests.conftest import write_file

P = b"0,1,2,3,4,5,"

FILES = [
    ("dt=2026-08-01/a.csv", P + b"a,b\n" + P + b"a,b\n"),
    ("dt=2026-08-02/b.csv.gz", P + b"c,d\r\n" + P + b"a,b"),
    (".dt=2026-08-02.inprogress", b"half a line"),
    ("dt=2026-08-01/late.csv", P + b"e,f\n"),
    ("_rejected.csv", b"x\n"),
    ("top.csv.bz2", P + b"a,b\n"),
]


def _land(root, name, data):
    """Write a file under a hidden name, then rename it into place."""
    final = os.path.join(root, name)
    os.makedirs(os.path.dirname(final), exist_ok=True)
    # The staging name keeps the extension, so it is compressed the same way.
    staging = os.path.join(os.path.dirname(final), ".landing-" + os.path.basename(final))
    write_file(staging, data)
    os.replace(staging, final)


def _run_with_restarts(start, watched, files=FILES):
    for group in (files[:2], files[2:4], files[4:]):
        queries = start()
        try:
            for name, data in group:
                _land(watched, name, data)
            for q in queries:
                q.processAllAvailable()
        finally:
            for q in queries:
                q.stop()


def _everything(tmp_path, files=FILES):
    full = tmp_path / "full"
    for name, data in files:
        write_file(full / name, data)
    return str(full)


def test_stream_counts_equal_batch_counts_after_restarts(spark, tmp_path):
    watched = str(tmp_path / "watched")
    os.makedirs(watched)
    snaps, ckpt = str(tmp_path / "snaps"), str(tmp_path / "ckpt")
    _run_with_restarts(lambda: [start_field_pair_counts(spark, watched, snaps, ckpt,
                                                        files_per_batch=1)], watched)
    got = [tuple(r) for r in read_counts(spark, snaps).collect()]
    expected = [tuple(r) for r in count_field_pairs(spark, _everything(tmp_path)).collect()]
    assert got == expected == [("a*b", 4), ("c*d", 1), ("e*f", 1)]


def test_stream_by_day_counts_late_files_in_their_day(spark, tmp_path):
    watched = str(tmp_path / "watched")
    os.makedirs(watched)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _run_with_restarts(lambda: [start_day_counts(spark, watched, table, ckpt, files_per_batch=1)],
                       watched)
    got = [tuple(r) for r in read_day_counts(spark, table).collect()]
    expected = [tuple(r) for r in count_field_pairs_by_day(spark, _everything(tmp_path)).collect()]
    assert got == expected


def test_feed_stream_quarantines_each_short_line_once(spark, tmp_path):
    watched = str(tmp_path / "watched")
    os.makedirs(watched)
    snaps, quarantine = str(tmp_path / "snaps"), str(tmp_path / "quarantine")
    ckpt = str(tmp_path / "ckpt")
    files = FILES + [("feed/p1.csv", P + b"a,b\r\n\r\n1,2,3\r\n" + P + b"a,b")]
    _run_with_restarts(lambda: list(start_feed_quarantine(spark, watched, snaps, quarantine,
                                                          ckpt, files_per_batch=1)),
                       watched, files)
    full = _everything(tmp_path, files)
    counts = [tuple(r) for r in read_counts(spark, snaps).collect()]
    assert counts == [("a*b", 6), ("c*d", 1), ("e*f", 1)]
    got = sorted(tuple(r) for r in read_quarantine(spark, quarantine).collect())
    expected = sorted(tuple(r) for r in short_records(spark, full).collect())
    assert got == expected == [("feed/p1.csv", 2, 1, ""), ("feed/p1.csv", 3, 3, "1,2,3")]


def test_quarantined_lines_are_numbered_across_splits(spark, tmp_path):
    watched, quarantine = str(tmp_path / "watched"), str(tmp_path / "quarantine")
    lines = [b"short" if i % 7 == 3 else P + b"a,%d" % i for i in range(200)]
    for name in ("a.csv", "b.csv"):
        _land(watched, name, b"\n".join(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        queries = start_feed_quarantine(spark, watched, str(tmp_path / "snaps"), quarantine, str(tmp_path / "ckpt"))
        try:
            for q in queries:
                q.processAllAvailable()
        finally:
            for q in queries:
                q.stop()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    got = [(r["file_path"], r["line_no"]) for r in read_quarantine(spark, quarantine).collect()]
    assert got == [(name, i + 1) for name in ("a.csv", "b.csv") for i in range(3, 200, 7)]


def test_merged_results_stream_and_malformed_line(spark, tmp_path):
    from pyspark.errors import StreamingQueryException

    from keytally.streaming import start_merged_results

    watched = str(tmp_path / "watched")
    os.makedirs(watched)
    snaps, ckpt = str(tmp_path / "snaps"), str(tmp_path / "ckpt")
    files = [("out/2026-07-01/run-1/part-r-00000", b"a\tb*c\t2000000000\nk*v\t1\n"),
             ("out/2026-07-02/run-1/part-r-00000", b"a\tb*c\t2000000000\n"),
             ("out/_temporary/part", b"not a result line\n")]
    _run_with_restarts(lambda: [start_merged_results(spark, watched, snaps, ckpt)], watched, files)
    got = [tuple(r) for r in read_counts(spark, snaps).collect()]
    assert got == [("a\tb*c", 4000000000), ("k*v", 1)]
    # A malformed line in a visible file stops the query.
    _land(watched, "out/2026-07-03/run-1/part-r-00000", b"no tab\n")
    query = start_merged_results(spark, watched, snaps, ckpt)
    try:
        with pytest.raises(StreamingQueryException, match="KEYTALLY_MALFORMED_RESULT_LINE"):
            query.processAllAvailable()
    finally:
        query.stop()


def test_changes_are_merged_into_ever_longer_runs(spark, tmp_path):
    from keytally.streaming.change_log import change_writer, covering_runs

    table = str(tmp_path / "table")
    assert read_counts(spark, table).collect() == []
    add, expected = change_writer(table), {}
    for batch_id in range(67):
        rows = [("all", 1), (f"k{batch_id % 5}", batch_id)]
        for key, cnt in rows:
            expected[key] = expected.get(key, 0) + cnt
        batch = spark.createDataFrame(rows, "key string, cnt long").coalesce(1)
        add(batch, batch_id)
        if batch_id in (7, 63, 66):
            add(batch, batch_id)  # as after a failure right before the commit
            assert [tuple(row) for row in read_counts(spark, table).collect()] == sorted(expected.items())
    names = [folder.rsplit("/", 1)[1] for folder in covering_runs(spark, table)]
    assert names == ["run=66-66", "run=65-65", "run=64-64", "run=0-63"]
    # A run that is still being written does not count.
    (tmp_path / "table" / "run=67-67").mkdir()
    assert len(covering_runs(spark, table)) == 4


def test_stream_by_day_writes_few_files_for_many_shuffle_partitions(spark, tmp_path):
    watched, table = tmp_path / "in", tmp_path / "table"
    _land(str(watched), "dt=2026-08-01/a.csv", b"".join(P + b"k%d,b\n" % (i % 400) for i in range(800)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        query = start_day_counts(spark, str(watched), str(table), str(tmp_path / "checkpoint"))
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(list(table.glob("day=2026-08-01/v=*/*.parquet"))) <= 2 * spark.sparkContext.defaultParallelism
    assert {row.key: row.cnt for row in read_day_counts(spark, str(table)).collect()} == {
        f"k{i}*b": 2 for i in range(400)}


def test_days_close_once_and_late_lines_are_set_aside(spark, tmp_path):
    from keytally.streaming import read_closed_days, read_lines_aside, start_closing_days

    def line(day: str, key: str) -> bytes:
        return f"0,{day},2,3,4,5,{key},x\n".encode()

    watched, table, first = str(tmp_path / "watched"), str(tmp_path / "table"), 1785542400  # 1 August 2026
    arrivals = [  # made-up files with the day in August on which they land
        (1, "a.csv", line("2026-08-01 10:00:00", "a") * 2 + line("never", "a")),
        (4, "b.csv", line("2026-08-01T23:59:59Z", "a") + line("2026-08-02 00:00:00", "b")),
        (5, "c.csv", line("2026-08-01 10:00:00", "late") + line("2026-08-02 00:00:00", "b")),
        (6, "d.csv", line("1785542400", "late") + line("2026-08-06 00:00:00", "open"))]
    os.makedirs(watched)
    assert read_closed_days(spark, table).collect() == read_lines_aside(spark, table).collect() == []
    for day, name, content in arrivals:
        _land(watched, name, content)
        os.utime(os.path.join(watched, name), (first + (day - 1) * 86400,) * 2)
        query = start_closing_days(spark, watched, table, str(tmp_path / "checkpoint"))
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        closed = [(str(row[0]), *row[1:]) for row in read_closed_days(spark, table).orderBy("event_day").collect()]
        assert closed == [("2026-08-01", "a*x", 3), ("2026-08-02", "b*x", 2)][:max(0, day - 4)]
    aside = read_lines_aside(spark, table).orderBy("file_path", "line_no").collect()
    assert [(row["file_path"], row["line_no"], row["event_day"] is None) for row in aside] == [
        ("a.csv", 3, True), ("c.csv", 1, False), ("d.csv", 1, False)]


def test_files_of_a_batch_are_looked_up_in_few_tasks(spark, tmp_path):
    for i in range(200):
        write_file(tmp_path / f"in/{i}.csv", P + b"a,b\n")
    before = spark.conf.get(LISTING_TASKS)
    with few_listing_tasks(spark):
        query = start_field_pair_counts(spark, *(str(tmp_path / name) for name in ("in", "table", "checkpoint")))
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    assert spark.conf.get(LISTING_TASKS) == before
    assert [tuple(row) for row in read_counts(spark, str(tmp_path / "table")).collect()] == [("a*b", 200)]
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(str(query.runId))
              for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) < 200
