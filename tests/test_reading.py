"""Reading rules: hidden files, compression, globs, missing paths, line positions."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException

from keytally.errors import OutputExistsError
from keytally.plans.counts import count_field_pairs, sum_field_pairs
from keytally.plans.lines import invalid_utf8_lines, scan_lines, short_records
from keytally.sources.text import read_numbered_lines
from tests.conftest import output_bytes, write_file

P = b"0,1,2,3,4,5,"
LINE = P + b"a,b\n"


def _counts(rows):
    return {r["key"]: r["cnt"] for r in rows}


def test_directory_skips_hidden_and_reads_compressed(spark, tmp_path):
    d = tmp_path / "in"
    for name in ["a.txt", "b.gz", "c.bz2", "_skip", ".skip", "_x=1.csv", "_temporary/0/t.csv",
                 ".hidden/h.csv", "sub/.part.inprogress"]:
        write_file(d / name, LINE)
    rows = count_field_pairs(spark, str(d)).collect()
    assert _counts(rows) == {"a*b": 3}


def test_glob_selects_gzip_files(spark, tmp_path):
    d = tmp_path / "in"
    for name in ["a.txt", "b.gz", "c.bz2", "deep/d.gz", "_e.gz"]:
        write_file(d / name, LINE)
    assert _counts(count_field_pairs(spark, str(d), pattern="*.gz").collect()) == {"a*b": 2}


def test_subdirectories_and_partition_like_folders(spark, tmp_path):
    d = tmp_path / "in"
    for name in ["top.txt", "k=1/a.txt", "sub/b.txt"]:
        write_file(d / name, LINE)
    assert _counts(count_field_pairs(spark, str(d)).collect()) == {"a*b": 3}


def test_missing_input_fails(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        count_field_pairs(spark, str(tmp_path / "nope"), str(tmp_path / "out"))


@pytest.mark.parametrize("single_file", [False, True])
def test_existing_output_is_refused_and_untouched(spark, tmp_path, single_file):
    write_file(tmp_path / "in" / "a.csv", LINE)
    out = tmp_path / "out"
    write_file(out / "keep.txt", b"precious\n")
    with pytest.raises((AnalysisException, OutputExistsError), match="PATH_ALREADY_EXISTS"):
        count_field_pairs(spark, str(tmp_path / "in"), str(out), single_file=single_file)
    assert sorted(p.name for p in out.iterdir()) == ["keep.txt"]
    assert (out / "keep.txt").read_bytes() == b"precious\n"


def test_wide_sum_does_not_wrap(spark, tmp_path):
    data = P[:6] + b"2147483647,4,5,k,v\n" + P[:6] + b"1,4,5,k,v\n"
    write_file(tmp_path / "in" / "a.csv", data)
    rows = sum_field_pairs(spark, str(tmp_path / "in")).collect()
    assert [(r["key"], r["total"]) for r in rows] == [("k*v", 2147483648)]


def test_weights_follow_the_integer_rule(spark, tmp_path):
    fields = [b"007", b"-3", b"", b" 2", b"1.0", b"two", b"qty", b"1234567890123456789"]
    data = b"".join(b"0,1,2," + f + b",4,5,k,v\n" for f in fields)
    data += b"0,1,2,x,4,5,none,v\n"
    write_file(tmp_path / "in" / "a.csv", data)
    out = tmp_path / "out"
    rows = {r["key"]: r["total"] for r in sum_field_pairs(spark, str(tmp_path / "in"),
                                                          str(out)).collect()}
    assert rows == {"k*v": 4, "none*v": None}
    assert output_bytes(out) == b"k*v\t4\nnone*v\t\n"


def _brute_force_lines(files: dict[str, bytes]):
    """Expected (file, line_no, value) by splitting each file's bytes by hand."""
    expected = []
    for name, data in files.items():
        text = data.decode("utf-8", "replace")
        if text.startswith("﻿"):
            text = text[1:]
        parts = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        if parts and parts[-1] == "":
            parts.pop()
        expected += [(name, i + 1, v) for i, v in enumerate(parts)]
    return sorted(expected)


def _random_files(seed: int, n_files: int, n_lines: int) -> dict[str, bytes]:
    rng = random.Random(seed)
    files = {}
    for f in range(n_files):
        chunks = [b"\xef\xbb\xbf"] if f % 3 == 0 else []
        for i in range(rng.randint(1, n_lines)):
            body = f"{f},{i},x,{rng.randint(-5, 5)},y,z,P{rng.randint(0, 30)},buy".encode()
            if rng.random() < 0.05:
                body += b",\xff"  # a deliberately invalid byte, made up for the test
            chunks.append(body + rng.choice([b"\n", b"\r\n", b"\r"]))
        if rng.random() < 0.5:
            chunks[-1] = chunks[-1].rstrip(b"\r\n")
        name = f"d{f % 2}/f{f}.csv" + ("" if f % 4 else ".gz")
        files[name] = b"".join(chunks)
    return files


def test_line_numbers_match_brute_force(spark, tmp_path):
    files = _random_files(7, 9, 400)
    for name, data in files.items():
        write_file(tmp_path / "in" / name, data)
    got = sorted(tuple(r) for r in scan_lines(spark, str(tmp_path / "in")).collect())
    assert got == _brute_force_lines(files)


def test_line_numbers_survive_file_splits(spark, tmp_path):
    """Plain files bigger than a split are read by several tasks; positions stay exact."""
    files = {k: v for k, v in _random_files(11, 6, 3000).items() if not k.endswith(".gz")}
    for name, data in files.items():
        write_file(tmp_path / "in" / name, data)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes",
                                            "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    try:
        df = read_numbered_lines(spark, str(tmp_path / "in"))
        assert df.rdd.getNumPartitions() > len(files)
        got = sorted(tuple(r) for r in df.collect())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert got == _brute_force_lines(files)


def test_short_records_listed_with_positions(spark, tmp_path):
    write_file(tmp_path / "in" / "f.csv", P + b"a,b\r\n\r\n" + b"1,2,3,4,5,6,7\r\n" + P + b"c,d")
    write_file(tmp_path / "in" / "_bad.csv", b"x\n")
    rows = [tuple(r) for r in short_records(spark, str(tmp_path / "in")).collect()]
    assert sorted(rows) == [("f.csv", 2, 1, ""), ("f.csv", 3, 7, "1,2,3,4,5,6,7")]


def test_invalid_utf8_lines_count_bad_bytes(spark, tmp_path):
    # Made-up lines with deliberately invalid bytes (stray, overlong).
    write_file(tmp_path / "in" / "f.csv",
               b"ok\xef\xbf\xbd\n" + b"a\xffb\xfe\n" + b"plain\n" + b"\xc0\x80x\n")
    rows = sorted(tuple(r) for r in invalid_utf8_lines(spark, str(tmp_path / "in")).collect())
    assert rows == [("f.csv", 2, 2, "a�b�"), ("f.csv", 4, 2, "��x")]


def test_counting_again_sees_changed_files(spark, tmp_path):
    """Rows kept for one run are never served to a later run over changed files."""
    write_file(tmp_path / "in" / "a.csv", LINE)
    first = count_field_pairs(spark, str(tmp_path / "in"), str(tmp_path / "out1")).collect()
    write_file(tmp_path / "in" / "b.csv", LINE + P + b"c,d\n")
    second = count_field_pairs(spark, str(tmp_path / "in"), str(tmp_path / "out2")).collect()
    assert _counts(first) == {"a*b": 1}
    assert _counts(second) == {"a*b": 2, "c*d": 1}
    again = count_field_pairs(spark, str(tmp_path / "in")).collect()
    assert _counts(again) == {"a*b": 2, "c*d": 1}


def test_quarantine_counts_good_lines_and_keeps_short_ones(spark, tmp_path):
    from keytally.plans.counts import count_quarantined

    write_file(tmp_path / "in" / "feed.csv", b"\xef\xbb\xbf" + LINE + b"\r\n1,2,3\r\n" + LINE)
    rows = count_quarantined(spark, str(tmp_path / "in"), str(tmp_path / "out"),
                             str(tmp_path / "q")).collect()
    assert _counts(rows) == {"a*b": 2}
    quarantined = [tuple(r) for r in spark.read.parquet(str(tmp_path / "q")).collect()]
    assert sorted(quarantined) == [("feed.csv", 2, 1, ""), ("feed.csv", 3, 3, "1,2,3")]
    # An existing quarantine refuses the run before anything is written.
    with pytest.raises(OutputExistsError):
        count_quarantined(spark, str(tmp_path / "in"), str(tmp_path / "out2"), str(tmp_path / "q"))
    assert not (tmp_path / "out2").exists()


def test_listing_reads_no_data_and_skips_hidden(spark, tmp_path):
    import datetime as dt

    from keytally.plans.days import day_folders
    from keytally.sources.text import list_files

    for name in ["dt=2026-08-02/a.csv", "dt=2026-08-01/b/c.csv.gz", "dt=2026-13-40/x.csv",
                 "dt=2026-08-03/_rejected.csv", "late.csv", ".hidden/d.csv"]:
        write_file(tmp_path / "in" / name, LINE)
    files = sorted(r["file_path"] for r in list_files(spark, str(tmp_path / "in")).collect())
    assert files == ["dt=2026-08-01/b/c.csv.gz", "dt=2026-08-02/a.csv",
                     "dt=2026-13-40/x.csv", "late.csv"]
    assert day_folders(spark, str(tmp_path / "in")) == [dt.date(2026, 8, 1), dt.date(2026, 8, 2)]


def test_single_file_input(spark, tmp_path):
    path = write_file(tmp_path / "one" / "only.csv.gz", LINE + LINE)
    assert _counts(count_field_pairs(spark, path).collect()) == {"a*b": 2}
    rows = [tuple(r) for r in scan_lines(spark, path).collect()]
    assert rows == [("only.csv.gz", 1, LINE.decode().rstrip("\n")),
                    ("only.csv.gz", 2, LINE.decode().rstrip("\n"))]
