"""Spelling variants, licences and collocations against plain versions; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from keytally.llm import licences, spelling

LONG = "word" * 5000


@pytest.fixture
def words() -> dict[str, int]:
    """Words over few letters, so that most have neighbours, with ties and repeated letters."""
    chance = random.Random(5)
    made = {"".join(chance.choices("abé", k=chance.randint(1, 6))): chance.choice([5, 5, 7, 30, 200, 2000])
            for _ in range(400)}
    return made | {LONG: 5, LONG + "x": 25, "": 9}


def differ_once(one: str, other: str) -> bool:
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) == len(short) + 1 and any(long[:at] + long[at + 1:] == short for at in range(len(long)))


def test_spelling_variants_are_those_of_all_pairs(spark, words):
    near = {word: [other for other in words if abs(len(word) - len(other)) < 2 and differ_once(word, other)]
            for word in words if len(word) < 99} | {LONG: [LONG + "x"], LONG + "x": [LONG]}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best is not None and words[best] >= 5 * words[word] else None
    expected = set()
    for word, n in words.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        expected.add((word, forms[word], root, n, len(near[word]), words.get(forms[word])))
    rows = spark.createDataFrame([(*row, "x") for row in words.items()] + [(None, 7, "x")],
                                 "word string, n long, before string")
    found = spelling.spelling_variants(rows).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert len({row["root"] for row in found}) < len(found) / 2


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    texts = spark.createDataFrame([("Wörter WÖRTER wörter, ärger",), (None,), ("",)], "text string")
    assert {tuple(row) for row in spelling.frequent_words(texts, 6, 2).collect()} == {("wörter", 2)}
    assert spelling.frequent_words(texts, 2, 1).count() == 3


LICENCE_TEXTS = [
    ("Released under the MIT License. Apache-license; mit   LICENSE mit license", "apache,mit", 4, 0.2),
    ("GNU Lesser General Public License", "gpl,lgpl", 1, 0.8),
    ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc", 0, 1.0),
    ("# SPDX-License-Identifier: MIT OR GPL-3.0-only\nAND more", "gpl,mit", 0, 0.2),
    ("SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND MPL-2.0", "gpl,mit,mpl", 0, 0.5),
    ("SPDX-License-Identifier: MIT OR GPL-3.0-only AND MPL-2.0 */", "gpl,mit,mpl", 0, 0.2),
    ("spdx-license-identifier: GPL-2.0+ WITH Classpath-exception-2.0", "gpl", 0, 0.5),
    ("SPDX-License-Identifier: ((Zlib) OR", "other", 0, 1.0),
    ("SPDX-License-Identifier:\nSPDX-License-Identifier: CC0-1.0 or", "public-domain", 0, 0.1),
    ("mit licenses, license mit", "", 0, 0.0), ("", "", 0, 0.0), (None, "", 0, 0.0),
    ("ß " * 100_000 + "mit license", "mit", 1, 0.2),
]


def test_licence_notices_and_expressions(spark):
    docs = spark.createDataFrame([(number, text, 7.0) for number, (text, *_) in enumerate(LICENCE_TEXTS)],
                                 "doc_id long, text string, SCORE double")
    found = licences.with_licences(docs).orderBy("doc_id").collect()
    assert [(row["labels"], row["n_base"], row["score"]) for row in found] == [row[1:] for row in LICENCE_TEXTS]
    assert found[-1]["first_word"] == found[-1]["last_word"] == 100_000
    assert found[0]["first_word"] == 3 and found[0]["last_word"] == 9 and found[1]["base_labels"] == "gpl"
    assert found[-2]["first_word"] is None and found[-2]["n_words"] == 0
    assert licences.with_licences(docs.limit(0)).collect() == []


def test_phrases_are_found_where_a_plain_search_finds_them():
    chance = random.Random(3)
    phrases = ["a b", "a b a", "b", "b a b b", "c"]
    search = licences.PhraseSearch(phrases)
    for _ in range(200):
        words = chance.choices([b"a", b"b", b"c", b"d"], k=chance.randint(0, 12))
        plain = [(at, phrase) for phrase in phrases for at in range(len(words))
                 if words[at:at + len(phrase.split())] == phrase.encode().split()]
        assert sorted(search.places(words)) == sorted(plain)


def plain_collocations(docs, least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in docs:
        lower = (text or "").translate({code: code + 32 for code in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", lower):
            own = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(own[at:at + size]) for at in range(len(own) - size + 1))
    rows = []
    for lang, count in counts.items():
        n = sum(times for phrase, times in count.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in candidates.items():
            if any(100 * f >= 50 * a for longer, f in candidates.items()
                   if len(longer) > len(phrase) and phrase in (longer[:2], longer[1:])):
                continue
            cuts = [(1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        rows += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return rows
