"""Find passages of benchmark texts in documents by Wu-Manber multi-pattern search.

The patterns are all windows of ten consecutive words of a benchmark item, the
units of the search are words, and a block is two of them. A table tells for
the last block of a position how far the next possible match lies, so most
positions are skipped. Where it says zero, the block selects the bucket of the
windows that end with it, and comparing all words confirms an occurrence.

Documents are searched where they lie, without a shuffle. The benchmark is read
in parts of bounded size, so it may be large as well; each part costs one more
pass over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from keytally.llm.files import checkpointed
from keytally.llm.texts import table, utf8, where_text, with_columns

WINDOW_WORDS = 10
#: A-Z become a-z; other ASCII characters but digits and letters separate words.
WORD_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else
                   byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32
                   for byte in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of digits, a-z and all non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


class PatternSearch:
    """Shift table and buckets for patterns of one length in words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(length - end, self.shift.get(block, self.farthest))
            self.buckets[pattern[-self.block:]][pattern] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Where patterns begin in ``words``, and the items they come from."""
        shift, farthest, length, block = self.shift, self.farthest, self.length, self.block
        end = length
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = shift.get(last, farthest)
            if not step:
                items = self.buckets[last].get(tuple(words[end - length:end]))
                if items is not None:
                    yield end - length, items
                step = 1
            end += step


@lru_cache(maxsize=2)
def searches(items: tuple[tuple[str | None, bytes], ...], window: int) -> list[PatternSearch]:
    """A search per pattern length: items of fewer than ``window`` words are one pattern each."""
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1) if length else ():
            patterns[length][tuple(words[start:start + length])].update([] if item is None else [item])
    return [PatternSearch(length, own) for length, own in patterns.items()]


def parts(benchmark: DataFrame, part_bytes: int) -> Iterator[tuple[tuple[str | None, bytes], ...]]:
    """The items of ``benchmark`` that have a text, in parts of about ``part_bytes`` of text, one at a time."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                            F.col("text").cast("binary").alias("text")).dropna(subset="text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = total // part_bytes + 1
    for part in range(number):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(number)) == part)
        yield tuple((row.item_id, bytes(row.text)) for row in own.collect())


MATCHES = (StructType().add("match_words", LongType()).add("match_starts", ArrayType(LongType()))
           .add("match_ends", ArrayType(LongType())).add("match_items", ArrayType(StringType())))


def match(text: bytes, own: list[PatternSearch], ranges: Iterator[tuple[int, int]] = (),
          items: Iterator[str] = ()) -> tuple[int, list[int], list[int], list[str]]:
    """A row of ``MATCHES`` for a text, with ranges and items that are known already."""
    words, ranges, items = words_of(text), list(ranges), set(items)
    for search in own:
        for start, sources in search.occurrences(words):
            ranges.append((start, start + search.length))
            items |= sources
    starts, ends = [], []
    for start, end in sorted(ranges):
        if ends and start <= ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    return len(words), starts, ends, sorted(items)


def matches(docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW_WORDS,
            part_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with the places where windows of ``benchmark`` items occur in ``text``.

    Adds ``match_words`` (words of the text), ``match_starts`` and
    ``match_ends`` (ranges of words, in order and apart from each other) and
    ``match_items`` (ids of the items as strings, sorted), in place of columns
    with these names. A null text has no words. Items without words match
    nothing; those without an id mark ranges but add nothing to ``match_items``.
    """
    def search(items: tuple):
        def compute():
            own = searches(items, window)

            def of_batch(batch: pa.RecordBatch) -> list[pa.Array]:
                earlier = (batch.column(name).to_pylist() for name in MATCHES.names[1:])
                rows = [match(text, own, zip(starts, ends, strict=True), found) for text, starts, ends, found
                        in zip(utf8(batch.column("text")), *earlier, strict=True)]
                return [pa.array([row[at] for row in rows], batch.schema.field(name).type)
                        for at, name in enumerate(MATCHES.names)]
            return of_batch
        return compute

    found = docs.drop(*MATCHES.names).withColumns(
        {field.name: F.array().cast(field.dataType) for field in MATCHES.fields[1:]}
        | {MATCHES.names[0]: F.lit(0).cast("long")})
    for number, items in enumerate(parts(benchmark, part_bytes)):
        found = with_columns(checkpointed(found) if number else found, MATCHES, search(items))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW_WORDS,
                      part_bytes: int = 4 << 20) -> DataFrame:
    """The rows of ``docs`` in whose text no window of ``benchmark`` items occurs."""
    def clean(items: tuple):
        def compute():
            own = searches(items, window)
            return lambda texts: [not match(text, own)[1] for text in texts]
        return compute

    for number, items in enumerate(parts(benchmark, part_bytes)):
        docs = where_text(checkpointed(docs) if number else docs, clean(items))
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is covered by windows of the benchmark, and by which items."""
    found = matches(table(spark, folder, "documents").select("doc_id", "text"),
                    table(spark, folder, "benchmark"))
    n_hit = F.aggregate(F.zip_with("match_starts", "match_ends", lambda start, end: end - start),
                        F.lit(0).cast("long"), lambda total, length: total + length)
    return found.select(
        "doc_id", F.col("match_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("match_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("match_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("match_starts") > 0).alias("contaminated"))
