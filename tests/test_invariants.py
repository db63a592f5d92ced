"""Laws of the count job, on random lines spread over random file layouts."""

from __future__ import annotations

import collections
import random

import pytest

from keytally.plans.counts import count_field_pairs, sum_field_pairs
from tests.conftest import write_file

# Made-up field values for the test, including the awkward cases: empty, spaces, a star, a tab,
# full-width letters, quotes and a stray invalid byte.
VALUES = [b"", b"a", b"A", b" a", b"a*b", b"b*", b"x\ty", "Ｐ1".encode(), b'"q', b"\\",
          b"\xff", b"10", b"2"]


def _lines(rng: random.Random, n: int) -> list[bytes]:
    out = []
    for i in range(n):
        f6, f7 = rng.choice(VALUES), rng.choice(VALUES)
        qty = rng.choice([b"1", b"-2", b"007", b"", b"x", b"3"])
        extra = rng.choice([b"", b",", b",note,more"])
        out.append(b"id%d,t,s,%s,p,c,%s,%s%s" % (i, qty, f6, f7, extra))
    # Repeated lines count every time.
    out += rng.sample(out, k=n // 10)
    return out


def _layout(root, lines: list[bytes], rng: random.Random) -> None:
    rng.shuffle(lines)
    n_files = rng.randint(1, 6)
    for f in range(n_files):
        part = lines[f::n_files]
        if not part:
            continue
        eol = rng.choice([b"\n", b"\r\n", b"\r"])
        data = eol.join(part) + rng.choice([eol, b""])
        name = rng.choice(["a/", "b/c/", ""]) + f"f{f}" + rng.choice([".csv", ".csv.gz", ".bz2"])
        write_file(root / name, data)


def _expected(lines: list[bytes]) -> collections.Counter:
    counter = collections.Counter()
    for line in lines:
        fields = line.decode("utf-8", "replace").split(",")
        counter[fields[6] + "*" + fields[7]] += 1
    return counter


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_counts_do_not_depend_on_layout(spark, tmp_path, seed):
    rng = random.Random(seed)
    lines = _lines(rng, 300)
    expected = _expected(lines)
    results = []
    for layout in range(2):
        root = tmp_path / f"layout{layout}"
        _layout(root, list(lines), random.Random(seed * 10 + layout))
        rows = count_field_pairs(spark, str(root)).collect()
        results.append([tuple(r) for r in rows])
        assert dict(results[-1]) == dict(expected)
        assert sum(c for _, c in results[-1]) == len(lines)
        keys = [k for k, _ in results[-1]]
        assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
        assert len(keys) == len(set(keys))
    assert results[0] == results[1]


def test_per_file_counts_add_up_to_the_whole(spark, tmp_path):
    from keytally.plans.counts import count_field_pairs_per_file

    rng = random.Random(6)
    _layout(tmp_path / "in", _lines(rng, 300), rng)
    per_file = count_field_pairs_per_file(spark, str(tmp_path / "in")).collect()
    summed: collections.Counter = collections.Counter()
    for r in per_file:
        summed[r["key"]] += r["cnt"]
    whole = {r["key"]: r["cnt"] for r in count_field_pairs(spark, str(tmp_path / "in")).collect()}
    assert dict(summed) == whole
    pairs = [(r["file_path"], r["key"]) for r in per_file]
    assert pairs == sorted(pairs, key=lambda p: (p[0].encode(), p[1].encode()))
