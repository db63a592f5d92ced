"""Find licence notices in texts and tell how far their terms restrict reuse.

An Aho-Corasick automaton over words finds notice phrases and identifier tags in one
pass. The expression after a tag, such as ``(MIT OR GPL-2.0-only) AND BSD-3-Clause``, is
evaluated by a shunting-yard parser: ``or`` leaves the choice of the freer
side, ``and`` binds to the stricter one, and ``with`` adds an exception to a licence.
"""

from __future__ import annotations

import re
from collections import deque
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from keytally.llm.decontamination import WORD_BYTES, words_of
from keytally.llm.texts import table, utf8, with_columns

#: The notices every scan counts, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: More notices and their labels.
PHRASES = {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

#: Precedes a licence expression.
TAG = "spdx license identifier"

#: How far the terms of a label restrict reuse, from 0 (not at all) to 1 (no reuse without consent).
RESTRICTIONS = {
    "public-domain": 0.1, "mit": 0.2, "isc": 0.2, "bsd": 0.2, "apache": 0.2, "cc-by": 0.2,
    "mpl": 0.5, "lgpl": 0.5, "cc-by-sa": 0.8, "gpl": 0.8, "agpl": 0.9, "cc-by-nc": 1.0, "proprietary": 1.0,
}

#: First parts of licence identifiers whose label is another word.
IDENTIFIERS = {"0bsd": "bsd", "cc0": "public-domain", "unlicense": "public-domain"}

#: Terms under an exception to a copyleft licence, which lets other code stay apart.
WITH_EXCEPTION = 0.5
OTHER = "other"

_PRECEDENCE = {b"or": 1, b"and": 2, b"with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9.+:-]+)")


class Terms(NamedTuple):
    """What a licence, or an expression of several, asks for."""

    restriction: float
    labels: frozenset[str]


class PhraseSearch:
    """Aho-Corasick automaton over words."""

    def __init__(self, phrases: list[str]):
        self.following: list[dict[bytes, int]] = [{}]
        self.fallback, self.found = [0], [()]
        for phrase in phrases:
            words, state = phrase.encode().split(), 0
            for word in words:
                if word not in self.following[state]:
                    self.following[state][word] = len(self.following)
                    self.following.append({})
                    self.fallback.append(0)
                    self.found.append(())
                state = self.following[state][word]
            self.found[state] = ((phrase, len(words)),)
        waiting = deque(self.following[0].values())
        while waiting:
            state = waiting.popleft()
            for word, child in self.following[state].items():
                back = self.fallback[state]
                while back and word not in self.following[back]:
                    back = self.fallback[back]
                self.fallback[child] = self.following[back].get(word, 0)
                self.found[child] += self.found[self.fallback[child]]
                waiting.append(child)

    def places(self, words: list[bytes]) -> list[tuple[int, str]]:
        """The first word's number and the phrase of every occurrence, overlapping ones included."""
        places, state, following = [], 0, self.following
        for at, word in enumerate(words):
            while state and word not in following[state]:
                state = self.fallback[state]
            state = following[state].get(word, 0)
            if state and self.found[state]:
                places += [(at + 1 - size, phrase) for phrase, size in self.found[state]]
        return places


def terms_of(identifier: bytes) -> Terms:
    """The terms of one licence identifier such as ``gpl-2.0-or-later``; unknown ones count as the strictest."""
    name = identifier.decode().rstrip("+")
    known = [label for label in RESTRICTIONS if name == label or name.startswith(f"{label}-")]
    label = max(known, key=len) if known else IDENTIFIERS.get(name.split("-")[0], OTHER)
    return Terms(RESTRICTIONS.get(label, 1.0), frozenset([label]))


def _applied(operator: bytes, left: Terms, right: Terms) -> Terms:
    if operator == b"with":
        return Terms(min(left.restriction, WITH_EXCEPTION), left.labels)
    strictness = min if operator == b"or" else max
    return Terms(strictness(left.restriction, right.restriction), left.labels | right.labels)


def evaluated(text: bytes) -> Terms | None:
    """The terms of the licence expression at the start of a lower-case text, or None if there is none.

    The expression ends where no operator joins what follows. Missing brackets and
    operands at its end are forgiven.
    """
    values: list[Terms] = []
    operators: list[bytes] = []

    def apply() -> None:
        operator = operators.pop()
        if operator != b"(" and len(values) > 1:
            right = values.pop()
            values.append(_applied(operator, values.pop(), right))

    operand_next, at = True, 0
    while token := _TOKEN.match(text, at):
        word, at = token[1], token.end()
        if word in _PRECEDENCE and not operand_next:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[word]:
                apply()
            operators.append(word)
            operand_next = True
        elif word == b")" and not operand_next and b"(" in operators:
            while operators[-1] != b"(":
                apply()
            operators.pop()
        elif word == b"(" and operand_next:
            operators.append(word)
        elif operand_next and word not in _PRECEDENCE and word != b")":
            values.append(terms_of(word))
            operand_next = False
        else:
            break
    if operand_next and operators and operators[-1] != b"(":
        operators.pop()
    while operators:
        apply()
    return values[0] if values else None


def expressions(text: bytes, tag_ends: list[int]) -> list[Terms]:
    """The terms of the expressions that follow the words with the given numbers, in their lines."""
    # The translated text is as long as the text itself, so places are the same in both.
    words, found, passed = re.finditer(rb"[^ ]+", text.translate(WORD_BYTES)), [], 0
    for number in tag_ends:
        word = next(islice(words, number - passed, None))
        passed = number + 1
        end = text.find(b"\n", word.end())
        terms = evaluated(text[word.end():end if end >= 0 else len(text)].lower().lstrip(b" \t:="))
        if terms:
            found.append(terms)
    return found


SCAN = (StructType().add("n_words", LongType()).add("n_base", LongType()).add("first_word", LongType())
        .add("last_word", LongType()).add("base_labels", StringType()).add("labels", StringType())
        .add("score", DoubleType()))


def scanned(text: bytes, search: PhraseSearch) -> tuple:
    """The columns of ``SCAN`` for one UTF-8 text."""
    words = words_of(text)
    places = search.places(words)
    base = [at for at, phrase in places if phrase in BASE_PHRASES]
    base_labels = {BASE_PHRASES[phrase] for _, phrase in places if phrase in BASE_PHRASES}
    labels = base_labels | {PHRASES[phrase] for _, phrase in places if phrase in PHRASES}
    restrictions = [RESTRICTIONS[label] for label in labels]
    tags = [at + 2 for at, phrase in places if phrase == TAG]
    for terms in expressions(text, tags) if tags else []:
        labels |= terms.labels
        restrictions.append(terms.restriction)
    return (len(words), len(base), min(base, default=None), max(base, default=None), ",".join(sorted(base_labels)),
            ",".join(sorted(labels)), max(restrictions, default=0.0))


def with_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with what their texts say about licences.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of the places of the
    basic notices; ``labels`` of all notices and identifiers, sorted and joined by commas; and
    ``score``, how far the terms found restrict reuse, where all notices of a text
    apply together. A text without notices has score 0, empty labels and null places, as has a null text.
    Columns with these names are replaced.
    """
    place = docs.columns.index("text")

    def compute():
        search = PhraseSearch([*BASE_PHRASES, *PHRASES, TAG])

        def columns(batch: pa.RecordBatch) -> list:
            rows = [scanned(text, search) for text in utf8(batch.column(place))]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            return [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [[]] * 7, kinds)]

        return columns

    return with_columns(docs, SCAN, compute)


def licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document says about licences."""
    return with_licences(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
