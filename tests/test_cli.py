"""The command line reports the job outcome as an exit code."""

from __future__ import annotations

from keytally.cli import main
from tests.conftest import output_bytes, write_file

P = b"0,1,2,3,4,5,"


def test_exit_codes(spark, tmp_path):
    write_file(tmp_path / "in" / "a.csv", P + b"a,b\n" + P + b"a,b\n")
    assert main(["count", str(tmp_path / "in"), str(tmp_path / "out")]) == 0
    assert output_bytes(tmp_path / "out") == b"a*b\t2\n"
    # The output now exists: a rerun is refused.
    assert main(["count", str(tmp_path / "in"), str(tmp_path / "out")]) == 1
    write_file(tmp_path / "bad" / "a.csv", b"1,2\n")
    assert main(["count", str(tmp_path / "bad"), str(tmp_path / "out2")]) == 1
    assert main(["merge", str(tmp_path / "merged"), str(tmp_path / "out")]) == 0
    assert output_bytes(tmp_path / "merged") == b"a*b\t2\n"
    # The short line is set aside instead of failing the job.
    assert main(["quarantine", str(tmp_path / "bad"), str(tmp_path / "good"),
                 str(tmp_path / "q")]) == 0
    assert output_bytes(tmp_path / "good") == b""
    assert spark.read.parquet(str(tmp_path / "q")).count() == 1
