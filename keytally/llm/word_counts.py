"""Occurrences of words over a whole corpus, added up within tasks before they are shuffled."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.texts import utf8

#: Distinct words that a task holds at once.
MOST_WORDS = 200_000


def word_counts(docs: DataFrame, words_of: Callable[[bytes], Iterable], most_words: int = MOST_WORDS) -> DataFrame:
    """``word, n`` over all texts of ``docs``.

    ``words_of`` makes the words of a UTF-8 text. A task passes its counts on
    when it holds ``most_words``, so its memory does not grow with its input.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                counts.update(words_of(text))
                if len(counts) > most_words:
                    yield from _batches(counts)
                    counts.clear()
        yield from _batches(counts)

    return (docs.select(F.col("text").cast("binary")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _batches(counts: Counter, rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    words = pa.array(counts.keys()).cast(pa.string())
    numbers = pa.array(counts.values(), pa.int64())
    for start in range(0, len(words), rows):
        yield pa.RecordBatch.from_arrays([words[start:start + rows], numbers[start:start + rows]], names=["word", "n"])
