"""Job failures the library reports to its callers.

Validation happens inside Spark tasks through ``raise_error``; the message
starts with a fixed marker so that the failure can be recognised again after it
has travelled through the JVM, whatever wrapper the Spark client puts around it.
"""

from __future__ import annotations

SHORT_RECORD_MARKER = "KEYTALLY_SHORT_RECORD"
MALFORMED_LINE_MARKER = "KEYTALLY_MALFORMED_RESULT_LINE"


class ShortRecordError(RuntimeError):
    """A read line has fewer fields than the record format requires."""


class OutputExistsError(FileExistsError):
    """The output folder already exists; it is left untouched."""


class MalformedResultLineError(RuntimeError):
    """A ``key<TAB>count`` result line has no tab or a count that is not digits."""


def translate(exc: BaseException) -> BaseException:
    """Map a Spark failure carrying one of our markers to the library error."""
    text = str(exc)
    if SHORT_RECORD_MARKER in text:
        return ShortRecordError(_excerpt(text, SHORT_RECORD_MARKER))
    if MALFORMED_LINE_MARKER in text:
        return MalformedResultLineError(_excerpt(text, MALFORMED_LINE_MARKER))
    return exc


def _excerpt(text: str, marker: str) -> str:
    start = text.index(marker)
    line = text[start:].splitlines()[0]
    return line[:500]


class reraise_job_errors:
    """Context manager turning marked Spark failures into library errors."""

    def __enter__(self):
        return self

    def __exit__(self, exc_type, exc, tb):
        if exc is None:
            return False
        mapped = translate(exc)
        if mapped is exc:
            return False
        raise mapped from exc
