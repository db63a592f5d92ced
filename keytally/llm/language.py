"""Tell the languages of code-switched text word by word with a conditional random field.

A word's features are its affixes and character n-grams, hashed, and its place
in a lexicon of words known from training. Learned transitions between the
labels of neighbouring words make a label depend on the words around it, and
the forward-backward algorithm gives each word's label probabilities from the
whole text. A document's language is the one with the largest share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from keytally.llm.texts import table, utf8, where_text, with_columns
from keytally.llm.tokens import batched_by_size

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
NGRAMS = (2, 3, 4)
BUCKETS = 1 << 16
#: Words in a stretch of the forward-backward algorithm, and after how many the values are rescaled.
STEPS, RESCALE = 256, 16
#: Features of a text that count as known whatever they are: about as many as three words have.
FREE = 50


def words_of(text: bytes) -> list[str]:
    """The lower-case words of a UTF-8 text; none if it has no letter."""
    words = WORD.findall(text.decode().lower())
    return words if any(character.isalpha() for word in words for character in word) else []


@dataclass
class Labeller:
    """Weights of the features and transitions for each language."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray  # a row per bucket, then one per word of the lexicon
    transitions: np.ndarray

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``weights`` for distinct words, and where those of each word begin.

        With a mark on both ends of a word, its first and last n-grams are its affixes.
        """
        marked = np.frombuffer("".join(f"\x02{word}\x03" for word in words).encode("utf-32-le"), "<u4")
        word = np.cumsum(marked == 2) - 1
        lexicon = np.array([self.lexicon.get(own, -1) for own in words], dtype=np.int64)
        known = np.flatnonzero(lexicon >= 0)
        rows, owners, hashes = [lexicon[known] + BUCKETS], [known], marked.astype(np.uint64)
        for size in range(2, max(NGRAMS) + 1):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + marked[size - 1:]
            inside = word[size - 1:] == word[:len(hashes)]
            if size in NGRAMS:
                mixed = hashes[inside] * np.uint64(0xD6E8FEB86659FD93 + 2 * size)
                rows.append((mixed >> np.uint64(48)).astype(np.int64))
                owners.append(word[:len(hashes)][inside])
        order = np.argsort(np.concatenate(owners), kind="stable")
        counts = np.bincount(np.concatenate(owners), minlength=len(words))
        return np.concatenate(rows)[order], np.cumsum(counts) - counts

    def emissions(self, words: list[str]) -> np.ndarray:
        """A score per word and language."""
        rows, starts = self.features(words)
        return np.add.reduceat(self.weights[rows], starts, axis=0)

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """For every text, which has words, the mean probability of each language over them."""
        codes, distinct = pd.factorize(np.array([word for text in texts for word in text], dtype=object))
        lengths = np.array([len(text) for text in texts])
        starts = np.cumsum(lengths) - lengths
        probabilities = marginals(self.emissions(distinct.tolist())[codes], self.transitions, starts)
        return np.add.reduceat(probabilities, starts, axis=0) / lengths[:, None]

    def known(self, texts: list[list[str]]) -> np.ndarray:
        """For every text, which has words, the share of its features that training has met.

        ``FREE`` more count as met, so that a few new words don't make a short text unknown.
        With one language nothing is learned that could tell it from others, and all is known.
        """
        if len(self.languages) < 2:
            return np.ones(len(texts))
        codes, distinct = pd.factorize(np.array([word for text in texts for word in text], dtype=object))
        rows, starts = self.features(distinct.tolist())
        met = np.add.reduceat(self.weights.any(axis=1)[rows].astype(np.int64), starts)
        lengths = np.array([len(text) for text in texts])
        met, number = (np.add.reduceat(values[codes], np.cumsum(lengths) - lengths)
                       for values in (met, np.diff(starts, append=len(rows))))
        return (met + FREE) / (number + FREE)


def scaled(values: np.ndarray) -> np.ndarray:
    """The values of each item with 1 as the largest, against underflow."""
    return values / values.max(axis=tuple(range(1, values.ndim)), keepdims=True)


def marginals(emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Label probabilities of every word by the forward-backward algorithm.

    The chains of all texts lie end to end and begin at ``starts``. They are cut
    into stretches that are computed side by side: first how the labels before a
    stretch lead to those at its end, then what enters each stretch from either
    side, then the words within.
    """
    words, labels = emissions.shape
    stretches = -(-words // STEPS)
    score = np.ones((stretches * STEPS, labels))
    score[:words] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    # By step, so that what is computed together lies together.
    score = np.ascontiguousarray(score.reshape(stretches, STEPS, labels).swapaxes(0, 1))
    begins = np.append(starts, np.arange(words, stretches * STEPS))
    first = [begins[begins % STEPS == step] // STEPS for step in range(STEPS)]
    follow = np.exp(transitions - transitions.max())

    def moved(values: np.ndarray, step: int, along: np.ndarray) -> np.ndarray:
        """Past the border before a step; nothing carries over where a text begins."""
        result = values @ along
        result[first[step]] = values[first[step]].sum(axis=-1, keepdims=True)
        return scaled(result) if step % RESCALE == 0 else result

    through = np.broadcast_to(np.eye(labels), (stretches, labels, labels))
    for step in range(STEPS):
        through = moved(through, step, follow) * score[step][:, None]
    through = scaled(through)
    entering, leaving = np.ones((2, stretches, labels))
    for place in range(1, stretches):
        value = entering[place - 1] @ through[place - 1]
        entering[place] = value / value.max()
    for place in range(stretches - 1, 0, -1):
        value = through[place] @ leaving[place]
        leaving[place - 1] = value / value.max()

    result = np.empty_like(score)
    for step in range(STEPS):
        entering = result[step] = moved(entering, step, follow) * score[step]
    for step in range(STEPS - 1, -1, -1):
        result[step] *= leaving
        leaving = moved(leaving * score[step], step, follow.T)
    result = result.swapaxes(0, 1).reshape(-1, labels)[:words]
    return result / result.sum(axis=1, keepdims=True)


def training_words(docs: DataFrame, documents: int, part_words: int, seed: int) -> list[tuple[str, list[str]]]:
    """About ``documents`` texts per language, each with up to ``part_words`` words from anywhere in it."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for text in utf8(batch.column(0)):
                words = words_of(text)
                start = xxhash.xxh64_intdigest(text, seed) % max(1, len(words) - part_words + 1)
                chosen.append(" ".join(words[start:start + part_words]))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(chosen, pa.string())],
                                             names=["lang", "words"])

    counts = {row.lang: row["count"] for row in docs.groupBy("lang").count().collect()}
    sample = docs.sampleBy("lang", {lang: min(1.0, documents / count) for lang, count in counts.items()}, seed)
    rows = sample.select("text", "lang").mapInArrow(parts, "lang string, words string").collect()
    return sorted((row.lang, row.words.split(" ")) for row in rows if row.words)


def gradients(labeller: Labeller, words: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the mean loss in the weights and transitions, for chains of ``labels.shape[1]`` words each."""
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    rows, starts = labeller.features(distinct.tolist())
    emissions = np.add.reduceat(labeller.weights[rows], starts, axis=0)[codes].reshape(*labels.shape, -1)
    score = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    follow = np.exp(labeller.transitions - labeller.transitions.max())
    forward, backward = score.copy(), np.ones_like(score)
    for at in range(1, labels.shape[1]):
        forward[:, at] = scaled(forward[:, at - 1] @ follow * score[:, at])
    for at in range(labels.shape[1] - 1, 0, -1):
        backward[:, at - 1] = scaled((backward[:, at] * score[:, at]) @ follow.T)
    single = forward * backward
    single /= single.sum(axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] * follow * (score * backward)[:, 1:, None]
    pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
    np.add.at(pairs, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), -1)
    single = single.reshape(len(codes), -1)
    single[np.arange(len(codes)), labels.ravel()] -= 1
    by_word = np.zeros((len(distinct), single.shape[1]))
    np.add.at(by_word, codes, single)
    owners = np.repeat(np.arange(len(distinct)), np.diff(starts, append=len(rows)))
    slopes = np.stack([np.bincount(rows, column[owners], len(labeller.weights)) for column in by_word.T], axis=1)
    return slopes / len(codes), pairs / len(codes)


def train(docs: DataFrame, *, documents: int = 500, part_words: int = 200, rounds: int = 4,
          rate: float = 0.05, seed: int = 0) -> Labeller:
    """A labeller for the languages in ``lang``, learned from the texts that have one.

    It is fitted on about ``documents`` texts per language, whatever the size
    of ``docs``. Runs of 16 words are put together in pairs, often of different
    languages, so that the transitions are learned from switches as well.
    """
    texts = training_words(docs.where("lang is not null and text is not null"), documents, part_words, seed)
    languages = sorted({lang for lang, _ in texts})
    counts = Counter(word for _, words in texts for word in words)
    lexicon = {word: place for place, word in enumerate(word for word, count in counts.items() if count > 2)}
    labeller = Labeller(languages, lexicon, np.zeros((BUCKETS + len(lexicon), len(languages))),
                        np.zeros((len(languages), len(languages))))
    runs = [(languages.index(lang), np.resize(words[at:at + 16], 16).tolist())
            for lang, words in texts for at in range(0, len(words), 16)]
    random, step = np.random.default_rng(seed), 0
    state = [(weights, np.zeros_like(weights), np.zeros_like(weights))
             for weights in (labeller.weights, labeller.transitions)]
    for _ in range(rounds if len(languages) > 1 else 0):
        order = random.permutation(len(runs))[:len(runs) // 2 * 2]
        for at in range(0, len(order), 256):
            chosen, step = [runs[place] for place in order[at:at + 256]], step + 1
            labels = np.repeat([label for label, _ in chosen], 16).reshape(-1, 32)
            slopes = gradients(labeller, [word for _, words in chosen for word in words], labels)
            for (weights, mean, square), slope in zip(state, slopes, strict=True):  # Adam
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    labeller.weights = labeller.weights.astype(np.float32)
    return labeller


def judged(labeller: Labeller, texts: list[bytes], least_known: float = 0.0) -> list[tuple[str, float]]:
    """Language and score of every text.

    They are ``und`` and 0 for a text without letters, and for one of whose
    features training has met a smaller share than ``least_known``.
    """
    result = []
    for part in batched_by_size(texts, 1 << 22):
        words = [words_of(text) for text in part]
        rated = [own for own in words if own] if labeller.languages else []
        shares = labeller.shares(rated) if rated else []
        known = labeller.known(rated) >= least_known if rated and least_known else [True] * len(shares)
        found = iter([share if fits else None for share, fits in zip(shares, known, strict=True)])
        for own in words:
            share = next(found) if own and rated else None
            result.append((UNKNOWN, 0.0) if share is None else
                          (labeller.languages[int(share.argmax())], min(1.0, float(share.max()))))
    return result


PREDICTION = StructType().add("lang_pred", StringType()).add("score", DoubleType())


def with_predictions(docs: DataFrame, labeller: Labeller) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged by ``text`` alone.

    The score is the mean probability of the language over the words, from 0 to
    1; at a tie the language that comes first by name wins. Columns with these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(labeller)

    def compute():
        def of_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = judged(shared.value, utf8(batch.column("text")))
            return [pa.array([row[0] for row in rows], pa.string()),
                    pa.array([row[1] for row in rows], pa.float64())]
        return of_batch

    return with_columns(docs, PREDICTION, compute)


def with_language(docs: DataFrame, least_score: float = 0.0, least_known: float = 0.85) -> DataFrame:
    """The rows of ``docs`` in one of its own languages, by a labeller trained on them.

    Texts without letters go, and so do those that fit none of the languages:
    less than ``least_known`` of their affixes, n-grams and words occurred in
    training. Held-out documents have over 0.9, text in other languages and
    random letters under 0.8. Short texts and those that mix the languages stay,
    unless no language has a share of ``least_score``. If no row has a language,
    there is none to recognise and no row stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))
    return where_text(docs, lambda: lambda texts: [
        language != UNKNOWN and score >= least_score
        for language, score in judged(shared.value, texts, least_known)])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    labeller = train(docs.where(~F.col("held_out")))
    return with_predictions(docs.drop("lang"), labeller).select("doc_id", "held_out", "lang_pred", "score")
