"""Remove passages of 35 or more words that occur more than once in a corpus.

A window is 35 consecutive words of a document; every word that a repeated
window covers goes, in all its places. Few windows are repeated, so a count-min
sketch sorts out the others before anything is shuffled:

1. Each task counts its windows in a sketch of fixed size, and the sketches are
   added up. To keep them small, a window counts under its anchor, the least
   hash among the shorter word runs in it. Equal windows have equal anchors,
   and neighbouring windows mostly share one, so a tenth of the entries will do.
   An anchor's count is never below that of its windows, nor a sketch's
   estimate below the count: no repeated window is lost. A sketch too large for
   every worker to hold stays a table with a row per filled cell, from which each
   block of documents gets those of its own cells that count more than one.
2. Windows whose estimate is over one are grouped exactly, by 128 bits of hash.
   Those that do occur again return to the blocks of documents they came from,
   where the words they cover are removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keytally.llm.blocks import free_name, in_blocks, text_bytes
from keytally.llm.texts import table, utf8

WINDOW_WORDS = 35
ANCHOR_WORDS = 16
#: Multipliers of the two window hashes: odd, so that they have an inverse modulo 2^64.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SKETCH_ROWS = 2
PART_BITS = 20
WORD = re.compile(rb"[^\x20\x09-\x0d]+")


@lru_cache(maxsize=4)
def powers(factor: int, length: int) -> np.ndarray:
    """Powers of ``factor`` modulo 2^64, from the first on."""
    factors = np.full(length, factor, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def run_hashes(words: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of every run of ``length`` words, given hashes of the words.

    It is a polynomial in ``factor``, taken from running sums.
    """
    size = 1 << len(words).bit_length()
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(factor, size)[:len(words)], out=sums[1:])
    runs = sums[length:] - sums[:-length]
    runs *= powers(pow(factor, -1, 1 << 64), size)[:len(runs)]
    return mixed(runs)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with their bits spread evenly."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window, where its anchor begins; and the hashes of all runs of anchor length."""
    length = min(ANCHOR_WORDS, window)
    runs = run_hashes(words, length, FACTORS[0])
    views = np.lib.stride_tricks.sliding_window_view(runs, window - length + 1)
    return np.arange(len(views)) + views.argmin(axis=1), runs


def anchor_hashes(texts: list[bytes], window: int) -> np.ndarray:
    """The anchors of all windows of the texts, each place once."""
    found = [np.zeros(0, dtype=np.uint64)]
    for words in map(word_hashes, texts):
        if len(words) >= window:
            places, runs = anchors(words, window)
            found.append(runs[np.unique(places)])
    return np.concatenate(found)


def word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, text.split()), dtype=np.uint64)


def cells(hashes: np.ndarray, row: int, width: int) -> np.ndarray:
    """The cell of each hash in a row of the sketch."""
    return (hashes >> np.uint64(32 * row)) % np.uint64(width)


def repeated_cells(docs: DataFrame, window: int, width: int) -> np.ndarray:
    """The merged sketch: for each row a bit per cell, set if its count is over one.

    Tasks send only the cells they filled. A part of 2^20 cells is merged in one
    place, and ``width`` bounds what reaches the driver and the executors.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = anchor_hashes(utf8(batch.column(0)), window)
            for row in range(SKETCH_ROWS):
                filled, counts = np.unique(cells(hashes, row, width), return_counts=True)
                parts = (filled >> np.uint64(PART_BITS)).astype(np.int64)
                edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
                for start, end in zip(edges, edges[1:]):
                    yield pa.RecordBatch.from_pydict({
                        "part": [row * (width >> PART_BITS) + int(parts[start])],
                        "cells": [(filled[start:end] & np.uint64((1 << PART_BITS) - 1)).astype("<u4").tobytes()],
                        "counts": [np.minimum(counts[start:end], 2).astype(np.uint8).tobytes()]})

    def merge(counted: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(1 << PART_BITS, dtype=np.uint8), None
        for batch in counted:
            for part, own, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own = np.frombuffer(own, "<u4")
                total[own] = np.minimum(total[own] + np.frombuffer(counts, np.uint8), 2)
        yield pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(total > 1).tobytes()]})

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(
        count, "part long, cells binary, counts binary")
    merged = counted.groupBy("part").applyInArrow(merge, "part long, bits binary")
    bits = np.zeros((SKETCH_ROWS * (width >> PART_BITS), 1 << (PART_BITS - 3)), dtype=np.uint8)
    for row in merged.toLocalIterator():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def in_sketch(hashes: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Which anchors have an estimate over one."""
    again = np.ones(len(hashes), dtype=bool)
    for row, bits in enumerate(sketch):
        cell = cells(hashes, row, 8 * len(bits))
        again &= (bits[cell >> np.uint64(3)] >> (np.uint64(7) - (cell & np.uint64(7))).astype(np.uint8) & 1) > 0
    return again


def repeated_in_blocks(blocks: DataFrame, block: str, window: int) -> DataFrame:
    """The sketch as a table: ``block, cell`` for the cells of each block whose count is over one.

    With 64 bits for a cell, one row of the sketch is enough at any size.
    """
    text = blocks.columns.index("text")

    def count(group: pa.Table) -> pa.Table:
        filled, counts = np.unique(
            anchor_hashes(utf8(group.column(text).combine_chunks()), window), return_counts=True)
        return pa.table({block: pa.array(np.full(len(filled), group[block][0].as_py())),
                         "cell": filled.view(np.int64), "counts": counts})

    counted = blocks.groupBy(block).applyInArrow(count, f"{block} long, cell long, counts long")
    again = counted.groupBy("cell").agg(F.sum("counts").alias("total")).where("total > 1")
    return counted.join(again, "cell").select(block, "cell")


def candidates(words: np.ndarray, window: int, repeated: Callable[[np.ndarray], np.ndarray],
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the windows begin whose anchors are repeated, and their two hashes."""
    if len(words) < window:
        return (np.zeros(0, dtype=np.int64), *[np.zeros(0, dtype=np.uint64)] * 2)
    places, runs = anchors(words, window)
    own, which = np.unique(places, return_inverse=True)
    starts = np.flatnonzero(repeated(runs[own])[which])
    if not len(starts):
        return starts, *[np.zeros(0, dtype=np.uint64)] * 2
    return starts, *(run_hashes(words, window, factor)[starts] for factor in FACTORS)


def contained(first: np.ndarray, second: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which pairs of hashes are among the known pairs, which are sorted."""
    found = np.zeros(len(first), dtype=bool)
    place = np.searchsorted(known[0], first)
    for _ in range(2):  # two known windows may share the first hash
        inside = np.minimum(place, max(0, len(known[0]) - 1))
        if len(known[0]):
            found |= (known[0][inside] == first) & (known[1][inside] == second)
        place = place + 1
    return found


def without_words(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without some of its words and the white space after them."""
    spans = [match.start() for match in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0))
    places = [0, *(spans[edge] for edge in edges), len(text)]
    return b"".join(text[start:end] for start, end in zip(places[::2], places[1::2]))


def without_repeats(docs: DataFrame, *, window: int = WINDOW_WORDS, counts: bool = False,
                    most_cells: int = 1 << 29) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    Windows are judged on the given texts, the same document's included. Words
    are separated by ASCII white space and compared as they are; the white
    space between the words that stay is kept. A null text stays null, and a
    document of repeated passages only gets an empty one. ``counts`` adds the
    columns ``n_words`` and ``n_removed``, in place of any with these names.

    The sketch gets a cell for every eight bytes of text. Up to ``most_cells``
    every worker holds it (an eighth as many bytes, twice); a larger one is kept
    as a table and joined with the blocks. The result is the same.
    """
    size = text_bytes(docs)
    width = 1 << max(PART_BITS, (size // 8).bit_length())
    sketch = (docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, width))
              if width <= most_cells else None)
    added = ["n_words", "n_removed"] if counts else []
    block = free_name(docs, "block")
    blocks = in_blocks(docs.drop(*added), block, size)
    text = blocks.columns.index("text")

    def windows(group: pa.Table, is_repeated: Callable[[np.ndarray], np.ndarray]) -> pa.Table:
        found = [candidates(word_hashes(own), window, is_repeated)[1:]
                 for own in utf8(group.column(text).combine_chunks())]
        first, second = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        new = np.ones(len(first), dtype=bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        places = np.flatnonzero(new)
        return pa.table({
            block: pa.array(np.full(len(places), group[block][0].as_py())),
            "first": first[places].view(np.int64), "second": second[places].view(np.int64),
            "copies": np.diff(places, append=len(first))})

    def by_sketch(group: pa.Table) -> pa.Table:
        return windows(group, lambda hashes: in_sketch(hashes, sketch.value))

    def by_table(group: pa.Table, filled: pa.Table) -> pa.Table:
        own = np.append(np.sort(filled["cell"].to_numpy().view(np.uint64)), np.uint64(0))
        return windows(group, lambda hashes: own[np.searchsorted(own[:-1], hashes)] == hashes)

    def remove(group: pa.Table, repeated: pa.Table) -> pa.Table:
        known = [repeated[name].to_numpy().view(np.uint64) for name in ("first", "second")]
        order = np.lexsort(known[::-1])
        known = tuple(column[order] for column in known)
        texts, all_words, removed = [], [], []
        column = group.column(text).combine_chunks()
        for own in utf8(column):
            words = word_hashes(own)
            starts, first, second = candidates(words, window, lambda hashes: (
                in_sketch(hashes, sketch.value) if sketch else np.full(len(hashes), len(known[0]) > 0)))
            starts = starts[contained(first, second, known)]
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            edges[starts] += 1
            edges[starts + window] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            texts.append(without_words(own, gone) if len(starts) else own)
            all_words.append(len(words))
            removed.append(int(gone.sum()))
        kept = pc.if_else(column.is_valid(), pa.array(texts, pa.binary()), None).cast(column.type)
        group = group.set_column(text, "text", kept).drop_columns([block])
        for name, values in zip(added, (all_words, removed)):
            group = group.append_column(name, pa.array(values, pa.int64()))
        return group

    again = Window.partitionBy("first", "second")
    kind = f"{block} long, first long, second long, copies long"
    if sketch:
        found = blocks.groupBy(block).applyInArrow(by_sketch, kind)
    else:
        filled = repeated_in_blocks(blocks, block, window).groupBy(block)
        found = blocks.groupBy(block).cogroup(filled).applyInArrow(by_table, kind)
    repeated = found.withColumn("copies", F.sum("copies").over(again)).where("copies > 1").drop("copies")
    schema = blocks.drop(block).schema
    for name in added:
        schema = schema.add(name, LongType())
    return blocks.groupBy(block).cogroup(repeated.groupBy(block)).applyInArrow(remove, schema)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document belong to repeated passages, and a digest of the others."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeats(docs, counts=True).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
