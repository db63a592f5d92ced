"""Helpers that the operators share: tables, words, and columns made in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the Parquet tables in a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; a null text is empty.

    ``bytes.split()`` then cuts at exactly the six ASCII white-space bytes
    (0x09-0x0D, 0x20), and ``bytes.lower()`` lower-cases exactly A-Z.
    """
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def with_columns(docs: DataFrame, added: StructType,
                 compute: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """``docs`` with columns computed per Arrow batch.

    ``compute`` is called once per task and returns the function of a batch
    that makes the values of ``added``, in order. An input column whose name
    equals an added one (in any case) is replaced.
    """
    names = {field.name.lower() for field in added}
    kept = [i for i, field in enumerate(docs.schema) if field.name.lower() not in names]
    schema = StructType([docs.schema[i] for i in kept] + [
        StructField(field.name, field.dataType) for field in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            values = function(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in kept]
                + [value if isinstance(value, pa.Array) else pa.array(value) for value in values],
                names=[field.name for field in schema])

    return docs.mapInArrow(run, schema)


def where_text(docs: DataFrame, keep: Callable[[], Callable[[list[bytes]], list[bool]]]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is kept, with all their columns.

    ``keep`` is called once per task and returns the function that decides on
    the UTF-8 texts of an Arrow batch.
    """
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = keep()
        for batch in batches:
            yield batch.filter(pa.array(function(utf8(batch.column(place))), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
