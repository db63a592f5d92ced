"""Column expressions for positional, comma-delimited records.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
generated code next to the scan. Records have no quoting rules: quotes,
backslashes, tabs and spaces are ordinary characters, and empty fields are kept,
leading and trailing ones included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from keytally.errors import SHORT_RECORD_MARKER

# Characters with a meaning in Java regular expressions; a one-character
# delimiter outside this set is split on directly, without a regex engine.
_REGEX_META = set(".$|()[]{}^?*+\\")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delimiter_pattern(delimiter: str) -> str:
    """The Java regex that matches ``delimiter`` literally."""
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    if len(delimiter) == 1 and delimiter not in _REGEX_META:
        return delimiter
    if "\\E" in delimiter:
        return "".join("\\" + ch if ch in _REGEX_META else ch for ch in delimiter)
    return "\\Q" + delimiter + "\\E"


def split_fields(line: Column | str, delimiter: str = ",") -> Column:
    """Split at every delimiter, keeping empty fields (``k`` delimiters give ``k+1`` fields)."""
    return F.split(_col(line), delimiter_pattern(delimiter), -1)


def min_width(positions: Sequence[int], min_fields: int | None = None) -> int:
    """Width a record needs: the highest position plus one, or more if asked."""
    if not positions:
        raise ValueError("at least one field position is required")
    if any(p < 0 for p in positions):
        raise ValueError("field positions are zero-based and must not be negative")
    width = max(positions) + 1
    return width if min_fields is None else max(width, min_fields)


def require_width(fields: Column | str, n: int, where: Column | None = None) -> Column:
    """``fields`` unchanged, or a task failure when the record has fewer than ``n`` fields.

    Written as a projection rather than a filter so the split is computed once
    and the check cannot be pruned away while the fields are used.
    """
    message = F.lit(f"{SHORT_RECORD_MARKER}: a record has fewer than {n} fields")
    if where is not None:
        message = F.concat(message, F.lit(" in "), where)
    fields = _col(fields)
    return F.when(F.size(fields) >= n, fields).otherwise(F.raise_error(message))


def has_min_fields(line: Column | str, delimiter: str, n: int) -> Column:
    """True when the line has at least ``n`` fields, i.e. ``n - 1`` delimiters.

    Byte-level, with no field array: the text before the ``n-1``-th delimiter
    is shorter than the line exactly when that delimiter exists. For a
    one-character delimiter only (longer ones could overlap).
    """
    line = _col(line)
    if n <= 1:
        return F.lit(True)
    return F.length(F.substring_index(line, delimiter, n - 1)) < F.length(line)


def nth_field(line: Column | str, delimiter: str, position: int) -> Column:
    """Zero-based field of a line that has it, without splitting the whole line.

    The text before the ``position+1``-th delimiter holds fields 0..position;
    its last field is the one asked for. For a one-character delimiter only.
    """
    return F.substring_index(F.substring_index(_col(line), delimiter, position + 1),
                             delimiter, -1)


def count_fields(line: Column | str, delimiter: str) -> Column:
    """Number of fields (delimiters plus one), counted without splitting.

    Every line has at least one field, a blank line exactly one. For a
    one-character delimiter this counts bytes; otherwise it splits.
    """
    line = _col(line)
    if len(delimiter) != 1:
        return F.size(split_fields(line, delimiter)).cast("int")
    return (F.length(line) - F.length(F.replace(line, F.lit(delimiter), F.lit(""))) + 1).cast("int")


def field_at(fields: Column | str, position: int) -> Column:
    """Zero-based field; the caller guarantees the width first."""
    return _col(fields).getItem(position)


def composite_key(parts: Sequence[Column], separator: str = "*") -> Column:
    """Join field values with ``separator``, with no escaping, trimming or folding."""
    if not parts:
        raise ValueError("a key needs at least one field")
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(separator))
        pieces.append(part)
    return F.concat(*pieces) if len(pieces) > 1 else pieces[0]


def key_from_fields(fields: Column | str, positions: Sequence[int] = (6, 7),
                    separator: str = "*") -> Column:
    """``field[p0] sep field[p1] ...`` over an already width-checked field array."""
    return composite_key([field_at(fields, p) for p in positions], separator)


# A weight is an optional minus sign then 1 to 18 ASCII digits, nothing else;
# 18 digits always fit a signed 64-bit integer. ``\z`` is the true end of input
# (``$`` would also match before a trailing line separator).
WEIGHT_PATTERN = r"^-?[0-9]{1,18}\z"


def parse_weight(field: Column | str) -> Column:
    """The field as a BIGINT when it is a plain decimal integer, else NULL."""
    field = _col(field)
    return F.when(field.rlike(WEIGHT_PATTERN), field.cast("bigint"))


# A price is an optional minus sign, 1 to 16 ASCII digits, a point and two digits.
PRICE_PATTERN = r"^-?[0-9]{1,16}\.[0-9]{2}\z"


def parse_price(field: Column | str) -> Column:
    """The field as a DECIMAL(18,2) when it is a plain price, else NULL."""
    field = _col(field)
    return F.when(field.rlike(PRICE_PATTERN), field.cast("decimal(18,2)"))
