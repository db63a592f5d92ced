"""Keys that should be one, keys shifted by commas, and comparisons of results; all lines are made up."""

from __future__ import annotations

from pathlib import Path

import pytest

from keytally.cli import main
from keytally.plans.days import cumulative_counts_by_day
from keytally.plans.lineitem import label_part_counts
from keytally.plans.lines import invalid_utf8_lines, scan_lines
from keytally.plans.profiles import comma_shifted_keys, split_keys
from tests.conftest import write_file

P = "0,1,2,3,4,5,"


def rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_keys_that_differ_in_case_space_and_width(spark, tmp_path):
    keys = ["P1,buy", "P1,buy", "Ｐ1,BUY", " p\t1 ,buy", "é1,buy", "É1,buy", "e1,buy", "\u30001,x", "1,x", "2,x"]
    write_file(tmp_path / "in/a.csv", "".join(f"{P}{key}\n" for key in keys).encode())
    assert rows(split_keys(spark, str(tmp_path / "in"))) == [
        ("1*x", "1*x", 1, 2, 2), ("1*x", "\u30001*x", 1, 2, 2),
        ("p1*buy", " p\t1 *buy", 1, 3, 4), ("p1*buy", "P1*buy", 2, 3, 4), ("p1*buy", "Ｐ1*BUY", 1, 3, 4)]


def test_keys_shifted_by_a_comma_in_quotes(spark, tmp_path):
    lines = [P + "P1,buy", '0,1,2,3,4,"Lamp, red",P1,buy', '0,1,2,3,4,"Lamp, red",P1,buy', P + '"a,b",buy',
             P + '"a,b', '0,"1,2",3,4,5,P1,buy,', '0,"1,2",3,4,5,6,7', 'a"b,1,2,3,4,5,P"2,buy']
    write_file(tmp_path / "in/a.csv", "\n".join(lines).encode())
    assert sorted(rows(comma_shifted_keys(spark, str(tmp_path / "in"))), key=repr) == sorted([
        (' red"*P1', "P1*buy", 2), ('"a*b"', '"a,b"*buy', 1), ("P1*buy", "buy*", 1), ("6*7", None, 1),
        ('P"2*buy', None, 1)], key=repr)


def test_comparing_and_rewriting_from_the_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    write_file(tmp_path / "in/a.csv", f"{P}a,b\n{P}a,b\n".encode())
    at = {name: str(tmp_path / name) for name in ("in", "all", "once", "counts", "distinct", "table", "few", "big")}
    assert main(["distinct", at["in"], at["once"]]) == 0
    assert main(["count", at["in"], at["counts"]]) == 0
    assert main(["count", at["once"], at["distinct"]]) == 0
    assert main(["compare", at["counts"], at["counts"]]) == 0
    assert main(["compare", at["counts"], at["distinct"]]) == 2
    assert main(["compare", at["counts"], at["all"]]) == 1
    assert main(["load", at["in"], at["table"]]) == 0
    assert main(["sample", at["in"], at["few"], "--lines", "1"]) == 0
    assert main(["compact", at["in"], at["big"]]) == 0
    assert b"".join(path.read_bytes() for path in Path(at["few"]).glob("part-*")) == f"{P}a,b\n".encode()


def test_parts_named_by_their_number_alone(spark):
    counts = spark.createDataFrame([("7*A", 2), ("07*A", 1), ("*A", 1), ("8*", 1)], "key string, cnt long")
    part = spark.createDataFrame([(7, "lamp", None), (9, "sofa", "B")], "p_partkey long, p_name string, p_brand string")
    assert sorted(rows(label_part_counts(counts, part))) == [
        ("*A", 1, None, None), ("07*A", 1, None, None), ("7*A", 2, "lamp", None), ("8*", 1, None, None)]


def test_encoded_surrogates_and_truncated_characters_become_one_mark(spark, tmp_path):
    write_file(tmp_path / "in/a.csv", b"a\xed\xa0\x80b\n\xe2\x82x\n\xed\xbf\xbf\xed\xa0\x80\xff\n\xed\x9f\xbf\n")
    assert [row[2] for row in rows(scan_lines(spark, str(tmp_path / "in")))] == [
        "a\ufffdb", "\ufffdx", "\ufffd\ufffd\ufffd", "\ud7ff"]
    assert [row[2] for row in rows(invalid_utf8_lines(spark, str(tmp_path / "in")))] == [3, 2, 7]


def test_running_totals_reach_days_without_lines(spark, tmp_path):
    for day, content in (("01", b"0,1,2,3,4,5,a,b\n"), ("02", b""), ("04", b"0,1,2,3,4,5,a,b\n"), ("05", b"")):
        write_file(tmp_path / f"in/dt=2026-08-{day}/a.csv", content)
    assert [(row[0].day, row[2]) for row in rows(cumulative_counts_by_day(spark, str(tmp_path / "in")))] == [
        (1, 1), (2, 1), (4, 2), (5, 2)]
