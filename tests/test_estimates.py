"""Estimates checked against exact counts computed by hand."""

from __future__ import annotations

import collections
import random

import pytest

from keytally.errors import ShortRecordError
from keytally.operators.sketches import frequent_candidates
from keytally.plans.estimates import (
    approx_count_quantiles,
    approx_distinct_keys,
    approx_heavy_hitters,
    combine_key_sketches,
    key_sketches,
    sample_counts,
)
from keytally.plans.profiles import frequent_keys, top_keys
from tests.conftest import write_file

P = b"0,1,2,3,4,5,"


def _skewed(tmp_path, seed=3, n=20000, files=6):
    """Lines with one hot key (a third of them) and a power-law tail."""
    rng = random.Random(seed)
    keys = []
    for _ in range(n):
        if rng.random() < 0.34:
            keys.append("HOT*buy")
        else:
            keys.append(f"P{int(rng.paretovariate(1.1)) % 5000}*{rng.choice(['buy', 'ret'])}")
    for f in range(files):
        part = keys[f::files]
        data = b"".join(P + k.replace("*", ",").encode() + b"\n" for k in part)
        write_file(tmp_path / "in" / (f"part-{f}.csv" + (".gz" if f % 2 else "")), data)
    return collections.Counter(keys)


def test_heavy_hitters_hold_exactly_the_frequent_keys(spark, tmp_path):
    exact = _skewed(tmp_path)
    n = sum(exact.values())
    rows = approx_heavy_hitters(spark, str(tmp_path / "in"), 0.01, 0.001).collect()
    got = {r["key"]: r["cnt_est"] for r in rows}
    for key, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert key in got
        if cnt < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert exact[key] <= est <= exact[key] + 0.001 * n
    assert [r["cnt_est"] for r in rows] == sorted((r["cnt_est"] for r in rows), reverse=True)


def test_candidates_cover_every_heavy_key(spark):
    rng = random.Random(5)
    keys = [f"k{int(rng.paretovariate(0.8)) % 3000}" for _ in range(30000)]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    candidates = {r["key"] for r in frequent_candidates(df, 0.01, 0.001).collect()}
    exact = collections.Counter(keys)
    assert len(candidates) <= 1000
    assert {k for k, c in exact.items() if c >= 0.009 * len(keys)} <= candidates


def test_heavy_hitters_among_more_keys_than_counters(spark, tmp_path):
    """60,000 keys that occur once, so every task's sketch has to drop some."""
    frequent = {"A,buy": 3000, "B,buy": 900, "C,buy": 400}
    keys = [f"P{i},ret" for i in range(60_000)] + [key for key, cnt in frequent.items() for _ in range(cnt)]
    random.Random(11).shuffle(keys)
    for part in range(4):
        write_file(tmp_path / "in" / f"{part}.csv", b"".join(P + key.encode() + b"\n" for key in keys[part::4]))
    result = approx_heavy_hitters(spark, str(tmp_path / "in"), 0.01, 0.001)
    got = [(row["key"], row["cnt_est"]) for row in result.collect()]
    assert [key for key, _ in got] == ["A*buy", "B*buy"]
    assert all(cnt <= est <= cnt + 0.001 * len(keys) for (_, est), cnt in zip(got, (3000, 900), strict=True))
    assert result._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_distinct_estimate_is_close_and_combines(spark, tmp_path):
    exact = _skewed(tmp_path, n=30000)
    row = approx_distinct_keys(spark, str(tmp_path / "in")).collect()[0]
    assert row["n_lines"] == sum(exact.values())
    assert abs(row["n_keys_est"] - len(exact)) <= 0.05 * len(exact)
    plain, packed = (key_sketches(spark, str(tmp_path / "in" / f"*.{kind}")) for kind in ("csv", "gz"))
    combined = combine_key_sketches(plain.unionByName(packed)).collect()[0]
    assert combined["n_lines"] == row["n_lines"]
    assert combined["n_keys_est"] == pytest.approx(row["n_keys_est"])


def test_sample_is_repeatable_and_validates_every_line(spark, tmp_path):
    exact = _skewed(tmp_path, n=30000)
    a = [tuple(r) for r in sample_counts(spark, str(tmp_path / "in"), 0.01, seed=9).collect()]
    b = [tuple(r) for r in sample_counts(spark, str(tmp_path / "in"), 0.01, seed=9).collect()]
    assert a == b
    hot = dict((k, e) for k, _, e in a)["HOT*buy"]
    assert abs(hot - exact["HOT*buy"]) <= 0.25 * exact["HOT*buy"]
    write_file(tmp_path / "in" / "zz-short.csv", b"short\n")
    with pytest.raises(Exception, match="KEYTALLY_SHORT_RECORD"):
        sample_counts(spark, str(tmp_path / "in"), 0.0001, seed=1).collect()


def test_quantiles_of_key_counts(spark, tmp_path):
    exact = _skewed(tmp_path)
    counts = sorted(exact.values())
    rows = approx_count_quantiles(spark, str(tmp_path / "in")).collect()
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99, 0.999, 1.0]
    for r in rows:
        lo = sum(c < r["cnt_q"] for c in counts)
        hi = sum(c <= r["cnt_q"] for c in counts)
        target = r["q"] * len(counts)
        assert lo - 0.01 * len(counts) <= target <= hi + 0.01 * len(counts)
    assert rows[-1]["cnt_q"] == counts[-1]


def test_hot_keys_and_top_k(spark, tmp_path):
    exact = _skewed(tmp_path)
    n = sum(exact.values())
    hot = [(r["key"], r["cnt"]) for r in frequent_keys(spark, str(tmp_path / "in")).collect()]
    expected = sorted(((k, c) for k, c in exact.items() if c >= 0.01 * n),
                      key=lambda kc: (-kc[1], kc[0]))
    assert hot == expected
    top = [tuple(r) for r in top_keys(spark, str(tmp_path / "in"), 100).collect()]
    ordered = sorted(exact.items(), key=lambda kc: (-kc[1], kc[0]))[:100]
    assert top == [(i + 1, k, c) for i, (k, c) in enumerate(ordered)]


def test_estimates_fail_on_short_lines(spark, tmp_path):
    _skewed(tmp_path, n=200)
    write_file(tmp_path / "in" / "bad.csv", b"1,2,3\n")
    with pytest.raises((ShortRecordError, Exception), match="KEYTALLY_SHORT_RECORD"):
        approx_heavy_hitters(spark, str(tmp_path / "in")).collect()


def test_distinct_keys_by_day(spark, tmp_path):
    from keytally.plans.estimates import approx_distinct_keys_by_day

    rng = random.Random(8)
    per_day_keys = {}
    for d in (1, 2, 3):
        keys = [f"P{rng.randint(0, 400 * d)}*buy" for _ in range(3000)]
        per_day_keys[d] = keys
        data = b"".join(P + k.replace("*", ",").encode() + b"\n" for k in keys)
        write_file(tmp_path / "in" / f"dt=2026-08-0{d}" / "a.csv.gz", data)
    write_file(tmp_path / "in" / "late.csv", P + b"zz,zz\n")
    rows = approx_distinct_keys_by_day(spark, str(tmp_path / "in")).collect()
    seen: set[str] = set()
    for row, d in zip(rows, (1, 2, 3)):
        exact = set(per_day_keys[d])
        seen |= exact
        assert str(row["day"]) == f"2026-08-0{d}"
        assert row["n_lines"] == 3000
        assert abs(row["n_keys_est"] - len(exact)) <= 0.05 * len(exact)
        assert abs(row["n_keys_to_date_est"] - len(seen)) <= 0.05 * len(seen)


def test_key_collisions_and_distinct_lines(spark, tmp_path):
    from keytally.plans.profiles import collisions, distinct_lines

    # Made-up records: two field pairs that join to the same key, and resent copies.
    data = (P + b"a*b,c\n" + P + b"a,b*c\n" + P + b"a,b*c\n" + P + b"x,y\n" + P + b"x,y\n"
            + b"9,1,2,3,4,5,x,y\n")
    write_file(tmp_path / "in" / "a.csv", data)
    assert [tuple(r) for r in collisions(spark, str(tmp_path / "in")).collect()] == [
        ("a*b*c", 2, 3)]
    assert [tuple(r) for r in distinct_lines(spark, str(tmp_path / "in")).collect()] == [
        ("a*b*c", 3, 2), ("x*y", 3, 2)]
