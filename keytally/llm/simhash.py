"""Find near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint's bit is set if it is set in over half of the hashes of the
text's word shingles. To find all pairs that differ in at most ``k`` of 64
bits, fingerprints are cut into so few segments that one of them differs by at
most one bit. Each fingerprint is indexed under every variant of its segments
with one bit deleted; near ones share a variant, so joining the index with
itself on equal variants finds them and counting the differing bits confirms them.

That join sorts the index by variant and compares what lies together. It does
not report every near pair but only as many as connect the same fingerprints,
fewer than there are index rows. A variant that very many fingerprints share is
split into parts, and every two parts are compared in a place of their own.

Equal fingerprints are joined as one, and near fingerprints into components,
so copies in any number cost no more than a row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.blocks import free_name, looked_up
from keytally.llm.components import components
from keytally.llm.files import checkpointed
from keytally.llm.texts import table, utf8

SHINGLE_WORDS = 4
MOST_BITS = 4
BITS = 64
#: Up to so many fingerprints of one variant are compared pair by pair at once, more of them one after the other.
FEW = 64


def fingerprint(text: bytes, words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """SimHash of a UTF-8 text's shingles of lower-case words, as a signed 64-bit integer.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    own = text.lower().split()
    if not own:
        return 0
    ends = np.cumsum([len(word) + 1 for word in own])
    size = min(words, len(own))
    starts, joined = [0, *ends[:-size].tolist()], b" ".join(own)
    spans = zip(starts, (ends[size - 1:] - 1).tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[start:end], seed) for start, end in spans], "<u8")
    counts = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                 .sum(axis=0, dtype=np.int64) for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` for every row; a null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(text, words) for text in utf8(batch.column(2))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), values],
                                             names=["doc_id", "text_hash", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, text_hash long, fingerprint long")


def segments(most_bits: int) -> list[range]:
    """The bits of each segment; one segment of two near fingerprints differs by at most one bit."""
    number = most_bits // 2 + 1
    return [range(BITS * at // number, BITS * (at + 1) // number) for at in range(number)]


def masked(bits: range, deleted: int | None = None) -> Column:
    """A fingerprint's segment, without one of its bits."""
    mask = sum(1 << bit for bit in bits if bit != deleted)
    return F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))


def crowded_variants(distinct: DataFrame, most_bits: int, most_rows: int) -> DataFrame:
    """``bit, rest, parts`` of the variants that may have over ``most_rows`` fingerprints.

    A variant joins two values of a segment, of which one then has over half as many.
    """
    found = []
    for bits in segments(most_bits):
        values = distinct.groupBy(masked(bits).alias("fingerprint")).agg(F.count(F.lit(1)).alias("rows"))
        variants = F.array(*[F.struct(F.lit(bit).alias("bit"), masked(bits, bit).alias("rest")) for bit in bits])
        found.append(values.where(F.col("rows") > most_rows // 2).select("rows", F.inline(variants)))
    return reduce(DataFrame.union, found).groupBy("bit", "rest").agg(
        F.ceil(F.sum("rows") / most_rows + 0.5).cast("int").alias("parts"))


def connected(values: np.ndarray, runs: np.ndarray, flags: np.ndarray, most_bits: int) -> np.ndarray:
    """For every value the first one that near values of its run lead to.

    ``runs`` numbers the run of each value in ascending order. Where ``flags``
    has a bit, only values that differ in it are compared.
    """
    roots = np.arange(len(values))

    def near(some: np.ndarray, others: np.ndarray | int) -> np.ndarray:
        differing = values[some] ^ values[others]
        return (np.bitwise_count(differing) <= most_bits) & ((flags[some] == 0) | (differing & flags[some] > 0))

    sizes = np.bincount(runs)
    rows, step, pairs = np.flatnonzero(sizes[runs] <= FEW), 0, [np.zeros((2, 0), dtype=np.int64)]
    while len(rows):
        step += 1
        rows = rows[rows + step < len(values)]
        rows = rows[runs[rows] == runs[rows + step]]
        close = rows[near(rows, rows + step)]
        pairs.append(np.stack([close, close + step]))
    one, other = np.concatenate(pairs, axis=1)
    while (roots[one] != roots[other]).any():
        least = np.minimum(roots[one], roots[other])
        np.minimum.at(roots, one, least)
        np.minimum.at(roots, other, least)
        roots = roots[roots]

    for run in np.flatnonzero(sizes > FEW):
        left = np.arange(*np.searchsorted(runs, [run, run + 1]))
        while len(left):
            root, left = left[0], left[1:]
            reached = [root]
            while reached and len(left):
                close = near(left, reached.pop())
                roots[left[close]] = root
                reached.extend(left[close])
                left = left[~close]
    return roots


def near_links(distinct: DataFrame, most_bits: int = MOST_BITS, most_rows: int = 1 << 15) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints that steps of up to ``most_bits`` bits connect.

    A fingerprint has at most one link per variant, or per part of a crowded
    one. No task compares more than two parts of ``most_rows`` at a time.
    """
    spark = distinct.sparkSession
    # Few bytes of fingerprints become many index rows, so they are dealt to all tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = checkpointed(distinct.select("fingerprint").repartition(tasks, F.xxhash64("fingerprint")))
    variants = F.array(*[F.struct(F.lit(bit).alias("bit"), masked(bits, bit).alias("rest"))
                         for bits in segments(most_bits) for bit in bits])
    index = distinct.select("fingerprint", F.inline(variants)).withColumn("part", F.lit(0).cast("long"))
    crowded = checkpointed(crowded_variants(distinct, most_bits, most_rows))
    number = crowded.count()
    if number:
        own = F.pmod(F.xxhash64("fingerprint"), "parts")
        pair = F.least(own, "other") * F.col("parts") + F.greatest(own, "other")
        index = index.drop("part").join(
            F.broadcast(crowded) if number <= 1 << 20 else crowded, ["bit", "rest"], "left").fillna(1, ["parts"])
        index = index.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
            "fingerprint", "bit", "rest", pair.alias("part"))

    # Values that share a whole segment share all its variants; only the first of these is to compare them.
    flags = np.array([0 if bit == bits[0] else 1 << bit for bits in segments(most_bits) for bit in bits], np.uint64)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((4, 0), dtype=np.int64)
        for batch in chain(batches, [None]):
            if batch is None:
                rows, end = kept, kept.shape[1]
            else:
                rows = np.concatenate([kept, [column.to_numpy() for column in batch.columns]], axis=1)
            new = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
            if batch is not None:  # the last variant may go on in the next batch
                end = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0
            rows, kept = rows[:, :end], rows[:, end:]
            if end:
                values = rows[3]
                roots = connected(values.view(np.uint64), np.append(0, np.cumsum(new[:end - 1])),
                                  flags[rows[0]], most_bits)
                linked = np.flatnonzero(roots != np.arange(end))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[roots[linked]]), pa.array(values[linked])], names=["a", "b"])

    return (index.select(F.col("bit").cast("long"), "rest", "part", "fingerprint")
            .repartition("bit", "rest", "part").sortWithinPartitions("bit", "rest", "part")
            .mapInArrow(link, "a long, b long"))


def least_of_component(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``fingerprint, least, n`` with the smallest ``first`` of its component, for ``fingerprint, first, n``."""
    distinct = checkpointed(distinct)
    roots = components(near_links(distinct, most_bits))
    classes = checkpointed(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"), F.col("n").alias("copies")))
    least = checkpointed(classes.groupBy("root").agg(F.min("first").alias("least"), F.count(F.lit(1)).alias("n")))
    return checkpointed(looked_up(classes, least, "root").select("fingerprint", "least", F.col("copies").alias("n")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Texts whose fingerprints differ in at most ``most_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to, or null if
    no text there has an id. Texts without words have the fingerprint 0 and are
    linked like any other; other columns of ``docs`` are ignored.
    """
    rows = checkpointed(fingerprints(docs, words).drop("text_hash"))
    least = least_of_component(rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), most_bits)
    return looked_up(rows, least, "fingerprint").select(
        "doc_id", "fingerprint", F.col("least").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id, rows without an id last.

    Where an id stands for several texts, only the rows with the text that is a copy
    go. Rows that repeat both id and text count as one, of which any stays.
    """
    rows = fingerprints(docs).groupBy("fingerprint", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    rows = checkpointed(rows.withColumn("place", F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_hash")))
    least = least_of_component(rows.groupBy("fingerprint").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n")))
    own_id, own_hash, text_hash = (free_name(docs, name) for name in ("own_id", "own_hash", "text_hash"))
    judged = checkpointed(looked_up(rows, least, "fingerprint").select(
        F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash),
        (F.col("place") == F.col("least")).alias("stays"), "copies"))

    docs_hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.col(text_hash) == F.col(own_hash))
    left = docs_hashed.join(judged.where("NOT stays").select(own_id, own_hash), same, "left_anti")
    repeated = judged.where("stays AND copies > 1").select(own_id, own_hash)
    if not repeated.isEmpty():
        left = left.join(repeated, same, "left_anti").unionByName(
            left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", text_hash]))
    return left.select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
