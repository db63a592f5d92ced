"""Judge documents by how public tokenizers cut them up.

Ordinary text in a language gives a typical number of characters per token, few
tokens for single bytes and a typical spread over the vocabulary. Text that
falls far outside what the other documents of its language show is likely to be
encoded wrongly, made of random strings or repeated. Two vocabularies measure
every whole text; the bands of accepted values come from all documents.

A few plain counts of words, symbols and repetition go with the measures, and a
text that is very short or mostly repetition fails whatever the tokenizers say.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.files import checkpointed
from keytally.llm.substrings import FACTORS, run_hashes
from keytally.llm.texts import table, utf8
from keytally.llm.tokens import batched_by_size

PIECES, RANKS = "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary of ``RANKS`` splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEASURES = ("chars_per_piece", "chars_per_token", "byte_share", "piece_entropy")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_pieces")
REPEAT_WORDS = 5
JOIN_PARTS = 256


def vocabularies(folder: str | None = None) -> tuple[bytes, bytes]:
    """The files of both vocabularies in ``folder`` (default: ``$TOKENIZER_DIR``), under 2 MB together."""
    return tuple(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes() for name in (PIECES, RANKS))


@lru_cache(maxsize=1)
def tokenizers(files: tuple[bytes, bytes]) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray, tiktoken.Encoding]:
    """Both tokenizers, and which ids of the first stand for a single byte."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[0])
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, files[1].splitlines())}
    return (pieces, np.array([pieces.is_byte(piece) for piece in range(pieces.vocab_size())]),
            tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}))


def counts(text: bytes) -> list[int]:
    """The first five of ``COUNTS`` for a UTF-8 text.

    Words are separated by ASCII white space; a repeated line has a word and
    equals an earlier one; repeated words lie in runs of five words that the
    text has twice or more.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > REPEAT_WORDS:
        runs = run_hashes(np.fromiter(map(hash, words), np.int64).view(np.uint64), REPEAT_WORDS, FACTORS[0])
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        starts = np.flatnonzero(times[which] > 1)
        edges[starts] += 1
        edges[starts + REPEAT_WORDS] -= 1
        repeated = int((np.cumsum(edges) > 0).sum())
    return [len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated]


def measures(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """``doc_id, lang`` and all of ``COUNTS`` and ``MEASURES`` for every row; a null text is empty.

    The entropy is that of the pieces in windows of 128 to 255, the last of them
    included, as a share of the largest possible, so texts of any length
    compare. Measures of a text without pieces are null.
    """
    def measured(texts: list[bytes]) -> Iterator[list]:
        pieces, is_byte, ranks = tokenizers(files)
        for part in batched_by_size(texts, 1 << 20):
            decoded = [text.decode() for text in part]
            for text, own, ids in zip(part, decoded, pieces.encode(decoded, num_threads=1), strict=True):
                row, total = [*counts(text), len(ids)], len(ids)
                if total:
                    ids = np.array(ids)
                    windows = max(1, total // 128)
                    _, times = np.unique(np.arange(total) * windows // total * len(is_byte) + ids, return_counts=True)
                    entropy = -(times / total * np.log2(times * windows / total)).sum()
                    row += [len(own) / total, len(own) / len(ranks.encode_ordinary(own)), float(is_byte[ids].mean()),
                            float(entropy / np.log2(total / windows)) if total > 1 else 0.0]
                else:
                    row += [None] * len(MEASURES)
                yield row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(measured(utf8(batch.column(2))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(
                    pa.array([row[at] for row in rows], pa.int64() if at < len(COUNTS) else pa.float64())
                    for at in range(len(COUNTS) + len(MEASURES)))], names=["doc_id", "lang", *COUNTS, *MEASURES])

    return docs.select("doc_id", "lang", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, "
        + ", ".join([f"{name} long" for name in COUNTS] + [f"{name} double" for name in MEASURES]))


def judged(measured: DataFrame, *, least_words: int = 10, most_repeated: float = 0.2, width: float = 3.0,
           short: int = 200) -> DataFrame:
    """Rows of ``measures`` with ``base_failed`` and ``kept``.

    ``base_failed``: under ``least_words`` words, or over ``most_repeated`` of
    them in repeated runs. Others are kept if every measure lies within
    ``width`` times the middle half's spread around the median of all documents
    of the language that pass the base rules. Texts of few pieces vary more,
    so the band widens as ``sqrt(1 + short / pieces)``. Documents without a
    language are compared with each other.
    """
    base = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = measured.withColumn("base_failed", base).withColumn("_lang", F.coalesce("lang", F.lit("")))
    quartiles = F.array(*[F.lit(share) for share in (0.25, 0.5, 0.75)])
    bands = rows.where("not base_failed").groupBy("_lang").agg(*[
        F.percentile_approx(name, quartiles, F.lit(1000)).alias(f"_{name}") for name in MEASURES])

    def inside(name: str) -> Column:
        low, middle, high = (F.col(f"_{name}")[at] for at in range(3))
        spread = F.greatest(high - low, 0.02 * middle, F.lit(0.002))
        return F.abs(F.col(name) - middle) <= width * spread * F.sqrt(1 + short / F.greatest("n_pieces", F.lit(1)))

    fits = reduce(Column.__and__, map(inside, MEASURES))
    # One language may hold most rows: its band is repeated, so that they are joined in parts.
    bands = bands.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id", "word_chars"), F.lit(JOIN_PARTS)).cast("int"))
    return rows.join(bands, ["_lang", "_part"], "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False))).select(*measured.columns, "base_failed", "kept")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, tokenizer measures and verdict for every document."""
    measured = checkpointed(measures(table(spark, folder, "documents"), vocabularies()))
    return judged(measured).select("doc_id", *COUNTS[:5], "base_failed", "kept", *MEASURES)
