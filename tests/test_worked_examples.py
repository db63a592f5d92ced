"""Small folders with the expected rows written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from keytally.plans.counts import count_distinct_keys
from keytally.plans.days import cumulative_by_day
from keytally.plans.lines import checked_widths, line_fields, line_keys, projected_fields
from keytally.plans.profiles import count_product_codes, empty_fields, field_count_histogram
from tests.conftest import write_file


@pytest.fixture
def folder(tmp_path) -> str:
    """Two files of made-up records: trailing empty fields, a note with a comma, empty codes."""
    write_file(tmp_path / "in" / "a.csv", b"1,t,s,2,9.5,web,P1,buy\r\n2,t,s,,9.5,web,P1,buy,\n")
    write_file(tmp_path / "in" / "b/c.csv", b"3,t,,1,,web,,buy,old, stock\n4,t,s,1,1,web,P2,")
    return str(tmp_path / "in")


@pytest.fixture
def short_folder(tmp_path) -> str:
    write_file(tmp_path / "short" / "a.csv", b"1,t,s,2,9.5,web,P1,buy\n1,t,s,2,9.5,web,P1\n")
    return str(tmp_path / "short")


def rows(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def test_every_field_is_kept(spark, folder):
    assert rows(line_fields(spark, folder)) == [
        ("a.csv", 1, 8, ["1", "t", "s", "2", "9.5", "web", "P1", "buy"]),
        ("a.csv", 2, 9, ["2", "t", "s", "", "9.5", "web", "P1", "buy", ""]),
        ("b/c.csv", 1, 10, ["3", "t", "", "1", "", "web", "", "buy", "old", " stock"]),
        ("b/c.csv", 2, 8, ["4", "t", "s", "1", "1", "web", "P2", ""])]


def test_widths_of_checked_lines(spark, folder, short_folder):
    assert rows(checked_widths(spark, folder)) == [
        ("a.csv", 1, 8), ("a.csv", 2, 9), ("b/c.csv", 1, 10), ("b/c.csv", 2, 8)]
    with pytest.raises(Exception, match="fewer than 8 fields"):
        checked_widths(spark, short_folder).collect()


def test_chosen_fields_and_their_keys(spark, folder):
    assert rows(projected_fields(spark, folder)) == [
        ("a.csv", 1, "P1", "buy"), ("a.csv", 2, "P1", "buy"), ("b/c.csv", 1, "", "buy"), ("b/c.csv", 2, "P2", "")]
    assert rows(line_keys(spark, folder)) == [
        ("a.csv", 1, "P1*buy"), ("a.csv", 2, "P1*buy"), ("b/c.csv", 1, "*buy"), ("b/c.csv", 2, "P2*")]


def test_single_codes_are_counted(spark, folder):
    assert [tuple(row) for row in count_product_codes(spark, folder).collect()] == [("", 1), ("P1", 2), ("P2", 1)]


def test_empty_fields_by_position(spark, folder):
    assert [tuple(row) for row in empty_fields(spark, folder).collect()] == [
        (0, 0, 4), (1, 0, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 0, 4), (6, 1, 4), (7, 1, 4)]


def test_lines_and_distinct_keys(spark, folder):
    assert rows(count_distinct_keys(spark, folder)) == [(4, 3)]


def test_widths_are_counted_without_rejecting_lines(spark, folder, short_folder):
    assert [tuple(row) for row in field_count_histogram(spark, folder).collect()] == [(8, 2), (9, 1), (10, 1)]
    assert [tuple(row) for row in field_count_histogram(spark, short_folder).collect()] == [(7, 1), (8, 1)]


def test_running_totals_stand_until_the_next_day_of_their_key(spark):
    first, second, fifth = (dt.date(2026, 8, day) for day in (1, 2, 5))
    per_day = spark.createDataFrame(
        [(first, "a", 2), (fifth, "a", 3), (second, "b", 1)], "day date, key string, cnt bigint")
    assert [tuple(row) for row in cumulative_by_day(per_day).collect()] == [
        (first, "a", 2), (second, "a", 2), (second, "b", 1), (fifth, "a", 5), (fifth, "b", 1)]
