"""Jobs that rewrite record folders, load them as a table, or report what arrived.

All lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from keytally.errors import OutputExistsError, ShortRecordError
from keytally.plans.counts import count_field_pairs
from keytally.plans.days import count_field_pairs_by_day
from keytally.plans.deliveries import host_deliveries
from keytally.plans.folders import (
    compact_record_folder,
    load_product_records,
    remove_resent_lines,
    sample_lines_per_key,
)
from tests.conftest import write_file

P = b"0,1,2,3,4,5,"
BOM = b"\xef\xbb\xbf"


@pytest.fixture
def folder(tmp_path) -> str:
    """Two days and a late file, with copies, an invalid byte, a blank line and a mark within a file."""
    write_file(tmp_path / "in/dt=2026-08-01/h1/a.csv", BOM + P + b"a,b\r\n" + P + b"\xff,b\n" + P + b"a,b\n")
    write_file(tmp_path / "in/dt=2026-08-02/h1/b.csv.gz", P + b"a,b\n" + P + b"c,d\r" + P + b"\xfe,b")
    write_file(tmp_path / "in/dt=2026-08-03/h2/c.csv", BOM + BOM + P + b"m,m\n")
    write_file(tmp_path / "in/late.csv", P + b"c,d\n" + P + b"late,x \n")
    write_file(tmp_path / "in/dt=2026-08-02/_rejected.csv", b"x\n")
    return str(tmp_path / "in")


def rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)


def lines_on_disk(folder) -> dict[str, list[bytes]]:
    """The lines below each folder, in the order of its files."""
    found: dict[str, list[bytes]] = {}
    for path in sorted(Path(folder).rglob("part-*")):
        found.setdefault(str(path.parent.relative_to(folder)), []).extend(path.read_bytes().split(b"\n")[:-1])
    return found


def test_each_distinct_line_stays_at_its_first_place(spark, folder, tmp_path):
    kept = rows(remove_resent_lines(spark, folder, str(tmp_path / "out")))
    first = P.decode()
    assert kept == sorted([
        ("dt=2026-08-01/h1/a.csv", 1, first + "a,b", 3), ("dt=2026-08-01/h1/a.csv", 2, first + "\ufffd,b", 2),
        ("dt=2026-08-02/h1/b.csv.gz", 2, first + "c,d", 2), ("dt=2026-08-03/h2/c.csv", 1, "\ufeff" + first + "m,m", 1),
        ("late.csv", 2, first + "late,x ", 1)], key=repr)
    assert lines_on_disk(tmp_path / "out") == {
        "dt=2026-08-01": [P + b"a,b", P + b"\xff,b"], "dt=2026-08-02": [P + b"c,d"],
        "dt=2026-08-03": [BOM + BOM + P + b"m,m"], ".": [P + b"late,x "]}
    again = remove_resent_lines(spark, str(tmp_path / "out"), str(tmp_path / "again"))
    assert {row["n_copies"] for row in again.collect()} == {1}
    assert again.count() == len(kept)


def test_compacting_keeps_every_byte_and_all_counts(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    sizes = rows(compact_record_folder(spark, folder, out))
    assert sizes == sorted([(None, 2, 34), (dt.date(2026, 8, 1), 3, 45), (dt.date(2026, 8, 2), 3, 45),
                            (dt.date(2026, 8, 3), 1, 18)], key=repr)
    assert lines_on_disk(out)["dt=2026-08-02"] == [P + b"a,b", P + b"c,d", P + b"\xfe,b"]
    assert not [path for path in Path(out).rglob("*") if "HIVE" in path.name]
    assert rows(count_field_pairs(spark, out)) == rows(count_field_pairs(spark, folder))
    assert rows(count_field_pairs_by_day(spark, out)) == rows(count_field_pairs_by_day(spark, folder))
    assert rows(compact_record_folder(spark, out, str(tmp_path / "again"))) == sizes


def test_a_large_day_gets_files_by_its_bytes(spark, tmp_path):
    lines = [b"%05d,1,2,3,4,5,6,7" % number for number in range(60_000)]
    write_file(tmp_path / "in/dt=2026-08-01/a.csv", b"\n".join(lines))
    write_file(tmp_path / "in/dt=2026-08-02/a.csv", lines[0])
    out = tmp_path / "out"
    sizes = compact_record_folder(spark, str(tmp_path / "in"), str(out), file_bytes=400_000).collect()
    files = list((out / "dt=2026-08-01").glob("part-*"))
    assert 1 < len(files) <= 1 + sizes[0]["n_bytes"] // 400_000
    assert len(list((out / "dt=2026-08-02").glob("part-*"))) == 1
    assert sorted(lines_on_disk(out)["dt=2026-08-01"]) == lines


@pytest.mark.parametrize("job", [remove_resent_lines, compact_record_folder, sample_lines_per_key])
def test_existing_outputs_are_refused_and_empty_inputs_give_empty_folders(spark, folder, tmp_path, job):
    (tmp_path / "out").mkdir()
    with pytest.raises(OutputExistsError):
        job(spark, folder, str(tmp_path / "out"))
    assert not list((tmp_path / "out").iterdir())
    write_file(tmp_path / "empty/dt=2026-08-01/a.csv", b"")
    assert job(spark, str(tmp_path / "empty"), str(tmp_path / "new")).collect() == []
    assert count_field_pairs(spark, str(tmp_path / "new")).collect() == []


def test_a_few_lines_of_every_key(spark, tmp_path):
    write_file(tmp_path / "in/dt=2026-08-01/a.csv", b"".join(P + b"a,b,%d\n" % number for number in range(50)))
    write_file(tmp_path / "in/b.csv", P + b"c,d\n" + P + b"c,d\n")
    chosen = sample_lines_per_key(spark, str(tmp_path / "in"), str(tmp_path / "out"), k=4).collect()
    assert sorted((row["key"], row["cnt"]) for row in chosen) == [("a*b", 50)] * 4 + [("c*d", 2)] * 2
    assert rows(count_field_pairs(spark, str(tmp_path / "out"))) == [("a*b", 4), ("c*d", 2)]
    write_file(tmp_path / "in/c.csv", b"".join(P + b"a,b,%d\n" % number for number in range(50)))
    more = sample_lines_per_key(spark, str(tmp_path / "in"), str(tmp_path / "more"), k=4).collect()
    old = {(row["file_path"], row["line_no"]) for row in chosen}
    assert all((row["file_path"], row["line_no"]) in old for row in more if row["file_path"] != "c.csv")
    write_file(tmp_path / "in/short.csv", b"a,b\n")
    with pytest.raises(ShortRecordError):
        sample_lines_per_key(spark, str(tmp_path / "in"), str(tmp_path / "failed"))
    assert not (tmp_path / "failed").exists()


def test_typed_records_keep_every_line(spark, tmp_path):
    write_file(tmp_path / "in/a.csv", "\n".join([
        "id,ts,store,qty,price,channel,product,kind,note", "1,2026-08-01 10:00:00,s,-07,9.50,web,P,buy",
        "2,2026-08-01T10:00:00Z,s, 2,-1.5,web,P,buy,", "3,1785578400,,1,12345678901234567.00,,,,a,,b"]).encode())
    table = load_product_records(spark, str(tmp_path / "in"), str(tmp_path / "table"))
    found = table.orderBy("line_no").selectExpr(
        "unix_seconds(event_time)", "quantity", "price", "record_id", "notes").collect()
    ten = 1785578400
    assert [tuple(row) for row in found] == [
        (None, None, None, "id", ["note"]), (ten, -7, Decimal("9.50"), "1", []),
        (ten, None, None, "2", [""]), (ten, 1, None, "3", ["a", "", "b"])]
    write_file(tmp_path / "in/short.csv", b"a,b\n")
    with pytest.raises(ShortRecordError):
        load_product_records(spark, str(tmp_path / "in"), str(tmp_path / "other"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        load_product_records(spark, str(tmp_path / "in"), str(tmp_path / "table"))


def test_days_without_a_delivery_show_as_zero(spark, tmp_path):
    write_file(tmp_path / "in/dt=2026-08-01/host-1/a/x.csv", b"one\n\n")
    write_file(tmp_path / "in/dt=2026-08-01/host-1/y.csv", b"")
    write_file(tmp_path / "in/dt=2026-08-03/host-2/x.csv.gz", b"one")
    write_file(tmp_path / "in/dt=2026-08-09/host-3.csv", b"beside the hosts\n")
    write_file(tmp_path / "in/dt=2026-08-08/host-2/_x.csv", b"hidden\n")
    write_file(tmp_path / "in/dt=2026-13-01/host-2/x.csv", b"no date\n")
    first, second, third = (dt.date(2026, 8, day) for day in (1, 2, 3))
    found = host_deliveries(spark, str(tmp_path / "in/dt=*/host-*")).collect()
    assert [tuple(row) for row in found] == [
        (first, "host-1", 1, 2), (first, "host-2", 0, 0), (second, "host-1", 0, 0), (second, "host-2", 0, 0),
        (third, "host-1", 0, 0), (third, "host-2", 1, 1)]
