"""Pack token ids of documents into training sequences of one length with little padding.

Documents are dealt at random over the tasks, and each task packs them group
by group, so no packing decision needs more than one group. Within a group,
whole sequences are cut off long documents and what remains is placed by
first-fit decreasing: the longest piece first, each into the first sequence
with room for it, which a tournament tree over the room left in the sequences
finds in logarithmic time. Sequences that stay noticeably short, usually only
the group's last one, are joined and cut anew; the tail goes into sequences
whose lengths are powers of two and need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.texts import table, utf8
from keytally.llm.tokens import WORD_VOCABULARY, tokenizer_json, word_encoder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Rows whose texts or ids a task copies between Arrow and Python at once.
ROWS = 500

Piece = tuple[int, int, int]
"""A part of a document: its number in the group, its first token, its length."""


class RoomTree:
    """Tournament tree over the room left in sequences; the root knows the largest."""

    def __init__(self, leaves: int, capacity: int):
        self.size = 1 << max(0, leaves - 1).bit_length()
        self.room = [capacity] * (2 * self.size)

    def place(self, length: int) -> int:
        """Take ``length`` from the first sequence that has it left; its number is returned."""
        room, node = self.room, 1
        while node < self.size:
            node *= 2
            if room[node] < length:
                node += 1
        place = node - self.size
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return place


def first_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces, none longer than ``capacity``."""
    tree = RoomTree(len(pieces), capacity)
    sequences: list[list[Piece]] = [[] for _ in pieces]
    for piece in sorted(pieces, key=lambda piece: -piece[2]):
        sequences[tree.place(piece[2])].append(piece)
    return [sequence for sequence in sequences if sequence]


def _cut(pieces: list[Piece], lengths: Iterator[int]) -> list[list[Piece]]:
    """The pieces end to end, cut into sequences of the given lengths."""
    sequences, room = [], 0
    for document, start, length in pieces:
        while length:
            if not room:
                room = next(lengths)
                sequences.append([])
            taken = min(room, length)
            sequences[-1].append((document, start, taken))
            start, length, room = start + taken, length - taken, room - taken
    return sequences


def pack_group(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """Sequences that hold every token of documents of these lengths exactly once.

    A sequence is either at most 1/64 short of ``capacity`` or as long as a
    power of two.
    """
    sequences = [[(document, start, capacity)] for document, length in enumerate(lengths)
                 for start in range(0, length - capacity + 1, capacity)]
    rest = [(document, length - length % capacity, length % capacity)
            for document, length in enumerate(lengths) if length % capacity]
    short: list[Piece] = []
    for sequence in first_fit_decreasing(rest, capacity):
        if sum(length for _, _, length in sequence) < capacity - capacity // 64:
            short += sequence
        else:
            sequences.append(sequence)
    whole, tail = divmod(sum(length for _, _, length in short), capacity)
    powers = [1 << bit for bit in reversed(range(tail.bit_length())) if tail >> bit & 1]
    return sequences + _cut(short, iter([capacity] * whole + powers))


def pack(docs: DataFrame, tokenizer: str, *, capacity: int = SEQUENCE_TOKENS,
         group_tokens: int = 1 << 22, seed: int = 0) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. ``tokenizer``
    is the content of a tokenizer file. Every document ends with the id 2, so
    a null or empty text gives one token. Rows that repeat an id are packed
    one by one; other columns of ``docs`` are ignored.

    Groups are closed at ``group_tokens`` tokens (or after one longer
    document), which bounds a task's memory. The order within a task is that
    of a hash, so a task that runs again makes the same sequences.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        sequence_id = TaskContext.get().partitionId() << 40
        ids: list[bytes] = []
        names: list = []
        arrow = pa.schema([])

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            rows = []
            for sequence in pack_group([len(own) // 4 for own in ids], capacity):
                offset = 0
                for document, start, length in sequence:
                    rows.append((names[document], start, length,
                                 ids[document][4 * start:4 * (start + length)],
                                 len(ids[document]) // 4, sequence_id, offset))
                    offset += length
                sequence_id += 1
            ids.clear()
            names.clear()
            for at in range(0, len(rows), ROWS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in
                     zip(zip(*rows[at:at + ROWS], strict=True), arrow, strict=True)], schema=arrow)

        held = 0
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            arrow = pa.schema([batch.schema.field(0), *counts[:2], ("ids", pa.binary()), *counts[2:]])
            for name, own in zip(batch.column(0).to_pylist(), encoder.encode(utf8(batch.column(1))),
                                 strict=True):
                ids.append(own + end)
                names.append(name)
                held += len(ids[-1]) // 4
                if held >= group_tokens:
                    yield from packed()
                    held = 0
        if ids:
            yield from packed()

    counts = [(name, pa.int64()) for name in
              ("start", "length", "doc_tokens", "sequence_id", "offset")]
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    place = F.xxhash64("doc_id", "text", F.lit(seed))
    dealt = (docs.select("doc_id", F.col("text").cast("binary").alias("text"), place.alias("place"))
             .repartition("place").sortWithinPartitions("place", "doc_id").drop("place"))
    return dealt.mapInArrow(run, f"doc_id {id_kind}, start long, length long, "
                            "ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = pack(table(spark, folder, "documents"), tokenizer_json(WORD_VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
