"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

The distinct words of a corpus form two tries, one of the words and one of the
words read backwards, and every node of them gets a number. A word without its
letter at some position is then a pair of integers: the node of the letters
before it and the node of those after it. Two words that share such a pair
differ in that one letter; a word that has the pair with nothing between the
two parts is the other without the letter. So an equality join on pairs gives
exactly the neighbours, whatever the length of the words.

The words with one pair differ in a single letter, so a group holds no more
words than the alphabet has letters, plus one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.files import checkpointed
from keytally.llm.word_counts import word_counts

#: Runs of Latin letters, A-Z already in lower case.
WORD = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form occurs at least so many times as often as its variant.
TIMES = 5

#: Words that share this many first letters are numbered by one task.
_SHARED = 4

# How a word takes part in a pair: without a letter, without a letter that
# follows its like (which leaves the same word as leaving out the first of
# them), or with all its letters.
_SKIPPED, _SKIPPED_AGAIN, _WHOLE = 0, 1, 2


def frequent_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of the words of all texts that are long and frequent enough; a null text has none."""
    def words_of(text: bytes) -> list[str]:
        return [word for word in WORD.findall(text.lower().decode()) if len(word) >= least_letters]

    return word_counts(docs, words_of).where(F.col("n") >= least_count)


def path_numbers(word: str, before: str, path: list[int], first_free: int) -> tuple[list[int], int]:
    """The trie nodes of ``word``, root first, given those of the word sorted right before it.

    Nodes that two tasks may meet are numbered by their letters, below zero;
    deeper ones belong to one task and take its next free numbers.
    """
    shared = 0
    for own, other in zip(word, before):
        if own != other:
            break
        shared += 1
    path = path[:shared + 1]
    code = 0 if shared >= _SHARED else sum(ord(letter) << 21 * at for at, letter in enumerate(word[:shared]))
    for depth in range(shared + 1, min(len(word), _SHARED - 1) + 1):
        code |= ord(word[depth - 1]) << 21 * (depth - 1)
        path.append(-1 - code)
    deeper = len(word) + 1 - len(path)
    path.extend(range(first_free, first_free + deeper))
    return path, first_free + deeper


def _numbered(batches: Iterator[pa.RecordBatch], backward: bool) -> Iterator[tuple[pa.RecordBatch, list[str], list]]:
    """Each batch of sorted words with the words and their paths."""
    free = TaskContext.get().partitionId() << 40
    before, path = "", [-1]
    for batch in batches:
        words, paths = batch.column("word").to_pylist(), []
        for word in words:
            word = word[::-1] if backward else word
            path, free = path_numbers(word, before, path, free)
            before = word
            paths.append(path)
        yield batch, words, paths


def _with_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, paths in _numbered(batches, backward=False):
        yield pa.RecordBatch.from_arrays(
            [batch["word"], batch["place"], batch["n"], pa.array(paths, pa.list_(pa.int64()))],
            names=["word", "place", "n", "prefixes"])


def _as_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, words, paths in _numbered(batches, backward=True):
        column = batch["prefixes"]
        nodes, ends = column.flatten().to_numpy(), np.cumsum([len(word) + 1 for word in words])
        for start in range(0, len(words), 1000):
            befores, afters, kinds, rows = [], [], [], []
            for at in range(start, min(start + 1000, len(words))):
                word, size = words[at], len(words[at])
                prefixes, suffixes = nodes[ends[at] - size - 1:ends[at]], np.array(paths[at][::-1], np.int64)
                letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
                befores += [prefixes[:-1], prefixes]
                afters += [suffixes[1:], suffixes]
                kinds += [np.append(False, letters[1:] == letters[:-1])[:size] * _SKIPPED_AGAIN, np.full(size + 1, _WHOLE)]
                rows.append(np.full(2 * size + 1, at))
            places = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(befores)), pa.array(np.concatenate(afters)), batch["place"].take(places),
                 batch["n"].take(places), pa.array(np.concatenate(kinds).astype(np.int8))],
                names=["before", "after", "place", "n", "kind"])


def word_pairs(words: DataFrame) -> DataFrame:
    """``before, after, place, n, kind``: each word as pairs of trie nodes, with a letter left out and whole."""
    def dealt(rows: DataFrame, letters: str) -> DataFrame:
        return rows.repartition(F.substring(F.expr(letters), 1, _SHARED)).sortWithinPartitions(F.expr(letters))

    forward = dealt(words.select("word", "place", "n"), "word").mapInArrow(
        _with_prefixes, "word string, place long, n long, prefixes array<long>")
    return dealt(forward, "reverse(word)").mapInArrow(
        _as_pairs, "before long, after long, place long, n long, kind byte")


def neighbours_in(group: list[dict]) -> Iterator[tuple[int, int, int, int]]:
    """For each word of a pair's group: its neighbours there, and the most frequent one's count and place."""
    def rank(member: dict) -> tuple[int, int]:
        return -member["n"], member["place"]

    skipped = sorted((member for member in group if member["kind"] != _WHOLE), key=rank)
    # The letter that a whole word lacks counts once among equal ones next to each other.
    longer = [member for member in skipped if member["kind"] == _SKIPPED]
    for whole in group:
        if whole["kind"] == _WHOLE and longer:
            yield whole["place"], len(longer), longer[0]["n"], longer[0]["place"]
    whole = [member for member in group if member["kind"] == _WHOLE]
    for place, member in enumerate(skipped):
        shorter = whole if member["kind"] == _SKIPPED else []
        others = skipped[place == 0:][:1] + shorter
        if others:
            best = min(others, key=rank)
            yield member["place"], len(skipped) - 1 + len(shorter), best["n"], best["place"]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [row for group in batch.column(0).to_pylist() for row in neighbours_in(group)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in zip(*found)],
                                             names=["place", "n_near", "best_n", "best"])


def followed(forms: DataFrame) -> DataFrame:
    """``word, root``: where ``word, form`` lead in the end.

    Every round doubles the length of the steps. A form is several times as frequent as
    its variant, so chains are short and never lead back.
    """
    steps = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = checkpointed(steps.join(onward, "root", "left"))
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return steps


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of the distinct words ``word, n``.

    ``n_near`` counts the words that differ by exactly one inserted, deleted or
    replaced letter. ``form`` is the most frequent of them (of equals the
    first in code-point order) if it occurs at least ``times`` as often as the word,
    else null, and ``form_n`` its count. ``root`` is where forms lead from the word: the word itself
    if it has none. Other columns are ignored, as are rows without a word.
    """
    # A word's place in code-point order stands for it, since long words would fill many pairs.
    words = checkpointed(words.where("word IS NOT NULL").select("word", "n").orderBy("word").withColumn(
        "place", F.monotonically_increasing_id()))
    groups = (word_pairs(words).groupBy("before", "after")
              .agg(F.collect_list(F.struct("place", "n", "kind")).alias("members"))
              .where(F.size("members") > 1).select("members"))
    near = groups.mapInArrow(_neighbours, "place long, n_near long, best_n long, best long").groupBy("place").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = checkpointed(words.join(near, "place", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.best")).alias("best"),
        F.when(is_form, -F.col("best.less")).alias("form_n")))
    forms = checkpointed(found.where("best IS NOT NULL").select("word", "best").join(
        words.select(F.col("place").alias("best"), F.col("word").alias("form")), "best").select("word", "form"))
    return found.join(forms.join(followed(forms), "word"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
