"""Jobs over a folder whose files hold no lines."""

from __future__ import annotations

import pytest

from keytally.plans.counts import count_distinct_keys, count_field_pairs
from keytally.plans.estimates import approx_count_quantiles, approx_distinct_keys
from keytally.plans.profiles import field_count_histogram, frequent_keys, top_keys
from tests.conftest import output_bytes, write_file


@pytest.fixture
def empty_folder(tmp_path):
    write_file(tmp_path / "in" / "empty.csv", b"")
    write_file(tmp_path / "in" / "empty.csv.gz", b"")
    return str(tmp_path / "in")


def test_empty_counts(spark, tmp_path, empty_folder):
    assert count_field_pairs(spark, empty_folder, str(tmp_path / "out")).collect() == []
    assert output_bytes(tmp_path / "out") == b""
    assert [tuple(r) for r in count_distinct_keys(spark, empty_folder).collect()] == [(0, 0)]


def test_empty_estimates_and_profiles(spark, empty_folder):
    assert [tuple(r) for r in approx_distinct_keys(spark, empty_folder).collect()] == [(0, 0.0)]
    assert approx_count_quantiles(spark, empty_folder).collect() == []
    assert frequent_keys(spark, empty_folder).collect() == []
    assert top_keys(spark, empty_folder).collect() == []
    assert field_count_histogram(spark, empty_folder).collect() == []
