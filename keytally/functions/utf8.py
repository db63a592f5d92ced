"""UTF-8 handling for text lines.

Spark's text reader keeps a line's raw bytes. ``decoded`` replaces invalid
sequences with U+FFFD, the way the JVM decodes text, so lines whose bad bytes
differ decode alike and their keys merge. ``count_invalid_bytes`` counts the
bytes that are not part of any valid UTF-8 sequence; it runs as an
Arrow-batched helper and is meant to be applied after ``is_valid`` has already
filtered the (rare) invalid lines on the JVM side.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decoded(raw_line: Column | str) -> Column:
    """The line as valid UTF-8, invalid sequences replaced by U+FFFD.

    An encoded surrogate (ED A0 80 to ED BF BF) becomes one U+FFFD, as does a
    truncated character; any other invalid byte becomes one each.
    """
    line = _col(raw_line)
    # Only invalid lines are looked at as characters, one per byte.
    characters = F.decode(line.cast("binary"), "ISO-8859-1")
    replaced = F.regexp_replace(characters, "\u00ed[\u00a0-\u00bf][\u0080-\u00bf]", "\u00ef\u00bf\u00bd")
    mended = F.encode(replaced, "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(line), line).otherwise(F.make_valid_utf8(mended))


def is_valid(raw_line: Column | str) -> Column:
    return F.is_valid_utf8(_col(raw_line))


def raw_bytes(raw_line: Column | str) -> Column:
    """The undecoded bytes of a line read by the text reader."""
    return _col(raw_line).cast("binary")


@F.pandas_udf(IntegerType())
def _invalid_bytes_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    # Defined here, so that workers need no copy of this package.
    def _invalid_byte_count(data: bytes | None) -> int | None:
        if data is None:
            return None
        # surrogateescape maps each byte outside a valid sequence to one lone
        # surrogate in U+DC80..U+DCFF; valid text never decodes to those.
        text = bytes(data).decode("utf-8", "surrogateescape")
        return sum(1 for ch in text if "\udc80" <= ch <= "\udcff")

    for raw in batches:
        yield raw.map(_invalid_byte_count).astype("Int32")


def count_invalid_bytes(raw: Column | str) -> Column:
    """Number of bytes of a BINARY value that are not valid UTF-8."""
    return _invalid_bytes_udf(_col(raw))
