"""Token ids of documents in binary files that give quick access to short documents.

A file holds one Zstandard frame per document, compressed with a dictionary
that all files share, then an index and a trailer:

- frame: the ids as little-endian unsigned integers of 2 bytes (4 for
  vocabularies of over 65,536 ids);
- index: an Arrow IPC stream with a row per document: ``doc_id``, ``n_tokens``
  and ``end``, the offset where its frame ends;
- trailer of 48 bytes: size of the index, bytes per id, SHA-256 of the dictionary.

The folder also holds the dictionary, named by its hash, and a manifest table
with a row per file, written last: files that it does not list do not count.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keytally.llm.files import committed, file_system, new_folder
from keytally.llm.texts import table, utf8
from keytally.llm.tokens import WORD_VOCABULARY, tokenizer_json, word_encoder

END_OF_DOCUMENT = 2
TRAILER, TRAILER_BYTES = "<QQ32s", 48
MANIFEST = "file string, documents long, tokens long, bytes long"


def _packed(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def train_dictionary(docs: DataFrame, tokenizer: str, width: int, *, documents: int = 2000,
                     size: int = 112_640, seed: int = 0) -> bytes:
    """A Zstandard dictionary trained on the ids of about ``documents`` sampled documents.

    The sample is drawn from all of ``docs`` and cut into parts of 8 KB, of
    which at most 32 MB are used. It only affects how small the files get. Too
    few samples for training serve as the dictionary themselves.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in word_encoder(tokenizer).encode(utf8(batch.column(0))):
                data = _packed(ids, width)
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([data[at:at + 8192] for at in range(0, len(data), 8192)],
                                      pa.binary())})

    share = min(1.0, documents / max(1, docs.count()))
    sample = docs.select("text").sample(share, seed).mapInArrow(parts, "part binary")
    samples = [bytes(row.part) for row in sample.limit(4096).collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


@lru_cache(maxsize=2)
def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, *,
                      file_bytes: int = 256 << 20) -> None:
    """Write the ids of all documents, in ascending order of ``doc_id``, to a new folder.

    ``tokenizer`` is the content of a tokenizer file. Each document ends with
    the id 2; a null text is empty. Null ids come first, and rows that share an
    id are all written. A file ends after the document that fills ``file_bytes``.
    """
    width = 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else 4
    dictionary = train_dictionary(docs, tokenizer, width)
    digest = hashlib.sha256(dictionary).digest()
    with committed(folder, f"{digest.hex()}.dictionary") as out:
        out.write(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        compressor = zstandard.ZstdCompressor(dict_data=_dictionary(dictionary), level=3)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        documents = (row for batch in batches for row in
                     zip(batch.column(0), encoder.encode(utf8(batch.column(1))), strict=True))
        following, number = next(documents, None), 0
        while following:
            name = f"tokens-{TaskContext.get().partitionId():06d}-{number:04d}.ids"
            names, counts, ends, at = [], [], [], 0
            with committed(folder, name) as out:
                while following and at < file_bytes:
                    frame = compressor.compress(_packed(following[1] + end, width))
                    out.write(frame)
                    at += len(frame)
                    names.append(following[0].as_py())
                    counts.append(len(following[1]) // 4 + 1)
                    ends.append(at)
                    id_type = following[0].type
                    following = next(documents, None)
                index = pa.table({"doc_id": pa.array(names, id_type), "n_tokens": counts, "end": ends})
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, index.schema) as stream:
                    stream.write_table(index)
                data = sink.getvalue()
                out.write(data)
                out.write(struct.pack(TRAILER, len(data), width, digest))
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "documents": [len(names)], "tokens": [sum(counts)],
                 "bytes": [at + len(data) + TRAILER_BYTES]})
            number += 1

    ordered = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")


class TokenFile:
    """One file, open for reading single documents by their place in it."""

    def __init__(self, folder: str, name: str):
        files, root = file_system(folder)
        self.data = files.open_input_file(f"{root}/{name}")
        size = self.data.size()
        length, self.width, digest = struct.unpack(TRAILER, self.data.read_at(TRAILER_BYTES, size - TRAILER_BYTES))
        self.index = pa.ipc.open_stream(
            self.data.read_at(length, size - TRAILER_BYTES - length)).read_all()
        self.ends = self.index["end"].to_numpy()
        with files.open_input_file(f"{root}/{digest.hex()}.dictionary") as stored:
            dictionary = stored.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"{name}: the dictionary is not the one that the file was written with")
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at ``place``; only its own frame is read."""
        start = int(self.ends[place - 1]) if place else 0
        frame = self.data.read_at(int(self.ends[place]) - start, start)
        return np.frombuffer(self.decompressor.decompress(frame), f"<u{self.width}")


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """One row per document of a folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it. ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                stored = TokenFile(folder, name)
                counts = stored.index["n_tokens"].to_numpy()
                starts = start + np.cumsum(counts) - counts
                runs = np.flatnonzero(np.diff((starts - start) >> 20)) + 1  # about 1M ids together
                for at, end in pairwise([0, *runs.tolist(), len(counts)]):
                    yield pa.RecordBatch.from_arrays(
                        [stored.index["doc_id"].slice(at, end - at).combine_chunks(),
                         pa.array(starts[at:end]), pa.array(counts[at:end]),
                         pa.array([stored.ids(place).astype("<u4").tobytes()
                                   for place in range(at, end)], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return (files.repartition(max(1, manifest.count()))
            .mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids binary"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files in the shared folder and read back from them."""
    target = new_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), target, tokenizer_json(WORD_VOCABULARY))
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
