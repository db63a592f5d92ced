"""Delimiter, positions and separator are arguments with checked values."""

from __future__ import annotations

import pytest

from keytally.functions.fields import delimiter_pattern, min_width
from keytally.plans.counts import count_field_pairs
from tests.conftest import output_bytes, write_file


@pytest.mark.parametrize("delimiter", ["|", ".", "::", "\\", "$"])
def test_delimiters_are_literal(spark, tmp_path, delimiter):
    d = delimiter.encode()
    line = d.join([b"0", b"1", b"x,y", b"3", b"4", b"5", b"p", b"k"]) + b"\n"
    write_file(tmp_path / "in" / "a.txt", line + line)
    rows = count_field_pairs(spark, str(tmp_path / "in"), str(tmp_path / "out"),
                             delimiter=delimiter, positions=(6, 7), separator="#").collect()
    assert [tuple(r) for r in rows] == [("p#k", 2)]
    assert output_bytes(tmp_path / "out") == b"p#k\t2\n"


def test_positions_set_the_minimum_width(spark, tmp_path):
    write_file(tmp_path / "in" / "a.txt", b"a,b,c\n")
    rows = count_field_pairs(spark, str(tmp_path / "in"), positions=(2, 0),
                             min_fields=None).collect()
    assert [tuple(r) for r in rows] == [("c*a", 1)]
    assert min_width([2, 0]) == 3
    assert min_width([6, 7], 8) == 8
    assert min_width([9], 8) == 10


def test_bad_arguments_are_rejected():
    with pytest.raises(ValueError):
        delimiter_pattern("")
    with pytest.raises(ValueError):
        min_width([-1, 2])
    with pytest.raises(ValueError):
        min_width([])
