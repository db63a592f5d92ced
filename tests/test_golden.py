"""Golden cases of the count job: input bytes in, output bytes out.

``@`` stands for the six ignored leading fields ``0,1,2,3,4,5,``. Each case runs
with ANSI mode on and off.
"""

from __future__ import annotations

import pytest

from keytally.errors import ShortRecordError
from keytally.plans.counts import count_field_pairs
from tests.conftest import output_bytes, write_file

P = b"0,1,2,3,4,5,"

# All inputs are made up for the tests; some hold deliberately invalid UTF-8.
CASES = {
    "basic": (P + b"pen,red\n" + P + b"ink,blue\n" + P + b"pen,red\n" + P + b"pen,blue\n",
              b"ink*blue\t1\npen*blue\t1\npen*red\t2\n"),
    "extra_fields": (P + b"a,b\n" + P + b"a,b,c,d\n,,,,,,a,b,\n", b"a*b\t3\n"),
    "empty_fields": (P + b"a,\n" + P + b",b\n" + P + b",\n,,,,,,,\n",
                     b"*\t2\n*b\t1\na*\t1\n"),
    "quotes": (P + b'"a,b",c\n', b'"a*b"\t1\n'),
    "backslash": (P + b"a\\,b,c\n", b"a\\*b\t1\n"),
    "verbatim": (P + b"a,1\n" + P + b"A,1\n" + P + b" a,1\n" + P + b"a,01\n",
                 b" a*1\t1\nA*1\t1\na*01\t1\na*1\t1\n"),
    "header": (b"c0,c1,c2,c3,c4,c5,c6,c7\n" + P + b"a,b\n", b"a*b\t1\nc6*c7\t1\n"),
    "key_collision": (P + b"a*b,c\n" + P + b"a,b*c\n", b"a*b*c\t2\n"),
    "byte_order": (P + b"a,z\n" + P + b"a b,a\n" + P + b"2,x\n" + P + b"10,x\n",
                   b"10*x\t1\n2*x\t1\na b*a\t1\na*z\t1\n"),
    "unicode_order": (P + b"\xf0\x9f\x98\x80,x\n" + P + b"\xef\xbd\x9e,x\n" + P + b"z,x\n",
                      b"z*x\t1\n\xef\xbd\x9e*x\t1\n\xf0\x9f\x98\x80*x\t1\n"),
    "line_endings": (P + b"a,b\n" + P + b"a,b\r\n" + P + b"a,b\r" + P + b"a,b", b"a*b\t4\n"),
    "invalid_utf8": (P + b"\xff,x\n" + P + b"\xfe,x\n", b"\xef\xbf\xbd*x\t2\n"),
    "tab_in_key": (P + b"a\tb,c\n", b"a\tb*c\t1\n"),
    "bom": (b"\xef\xbb\xbf" + P + b"a,b\n", b"a*b\t1\n"),
    "empty_input": (b"", b""),
}

FAILING = {
    "short_record": P + b"a,b\n" + P + b"a\n",
    "blank_line": P + b"a,b\n\n",
}


@pytest.mark.parametrize("ansi", [False, True], indirect=True)
@pytest.mark.parametrize("case", sorted(CASES))
def test_golden_output(spark, tmp_path, ansi, case):
    data, expected = CASES[case]
    write_file(tmp_path / "in" / "part.csv", data)
    rows = count_field_pairs(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert output_bytes(tmp_path / "out") == expected
    expected_total = sum(int(x.rsplit(b"\t", 1)[1]) for x in expected.split(b"\n") if x)
    assert sum(r["cnt"] for r in rows) == expected_total


@pytest.mark.parametrize("ansi", [False, True], indirect=True)
@pytest.mark.parametrize("case", sorted(FAILING))
def test_short_record_fails_the_job(spark, tmp_path, ansi, case):
    write_file(tmp_path / "in" / "part.csv", FAILING[case])
    with pytest.raises(ShortRecordError):
        count_field_pairs(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    # No committed output: no success marker and no part file holds counts.
    out = tmp_path / "out"
    assert not (out / "_SUCCESS").exists()
    if out.exists():
        assert output_bytes(out) == b""


@pytest.mark.parametrize("ansi", [False, True], indirect=True)
def test_single_file_equals_parts(spark, tmp_path, ansi):
    lines = b"".join(P + f"k{i % 37},{i % 3}\n".encode() for i in range(500))
    write_file(tmp_path / "in" / "a.csv", lines[: len(lines) // 2])
    write_file(tmp_path / "in" / "b.csv.gz", lines[len(lines) // 2:])
    count_field_pairs(spark, str(tmp_path / "in"), str(tmp_path / "parts"))
    rows = count_field_pairs(spark, str(tmp_path / "in"), str(tmp_path / "one"),
                             single_file=True).collect()
    data_files = [p for p in (tmp_path / "one").iterdir() if not p.name.startswith(("_", "."))]
    assert len(data_files) == 1
    assert output_bytes(tmp_path / "one") == output_bytes(tmp_path / "parts")
    assert [r["key"] for r in rows] == sorted(r["key"] for r in rows)
