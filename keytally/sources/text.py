"""Read a folder of text files as one row per line.

Reading rules, matching a line-oriented batch job over the same folder:

- every file at any depth is read; a file or folder whose name starts with
  ``_`` or ``.`` is hidden and skipped (in-progress, rejected and temporary
  output); ``.gz`` and ``.bz2`` files are decompressed by extension;
- LF, CRLF and CR all end a line, a last line without terminator is a line, a
  final terminator adds no empty line, and a UTF-8 byte order mark at the very
  start of a file is not part of the first line (Hadoop's line reader, which
  Spark's text source uses, does all of this);
- lines are decoded as UTF-8 with invalid sequences replaced by U+FFFD.

Scale notes:

- the hidden-file rule and the path filters are expressions over the file
  metadata only, so Spark applies them while listing files: filtered files are
  never opened;
- ``read_lines`` is a plain splittable text scan: no shuffle, no Python;
- ``read_numbered_lines`` adds each line's 1-based position in its file without
  shuffling the lines. Within a Spark partition the lines of one file split
  arrive in file order, so a per-partition Arrow helper numbers them; only
  files big enough to be split need their earlier splits' line counts, which
  come from a small aggregate over the same files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keytally.fs import exists
from keytally.functions.utf8 import decoded
from keytally.reuse import keep, release

# A path component starting with '_' or '.' marks a hidden file or folder.
HIDDEN_COMPONENT = r"(^|/)[_.]"

WILDCARD = re.compile(r"[*?\[{]")

# Split offsets are joined by broadcast only up to this many rows; beyond it
# the join is left to a shuffle join.
_MAX_BROADCAST_OFFSETS = 1_000_000


def uri_prefixes(spark: SparkSession, path: str) -> tuple[str, ...]:
    """What the URIs of the files under ``path`` begin with, percent-encoded, '/' included.

    Below a glob, paths are relative to the folder before the first wildcard. A
    local folder's URI may be written with one or three slashes.
    """
    plain = WILDCARD.split(path, maxsplit=1)[0]
    if plain != path:
        plain = plain[:plain.rfind("/") + 1] or "."
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(plain)
    uri = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toUri()
    folder = str(uri.getRawPath()).rstrip("/") + "/"
    if uri.getRawAuthority():
        return (f"{uri.getScheme()}://{uri.getRawAuthority()}{folder}",)
    return f"{uri.getScheme()}:{folder}", f"{uri.getScheme()}://{folder}"


def _decode(encoded: Column) -> Column:
    # File URIs percent-encode reserved characters but keep '+' literal.
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def relative_path(uri: Column, prefixes: tuple[str, ...]) -> Column:
    """The rest of a scanned file's URI after its folder (``uri_prefixes``), decoded.

    A file that was named itself has its bare name.
    """
    # Small on purpose: this expression is inlined wherever the path is used
    # (filters, projections), and large generated code runs slowly.
    encoded = F.substring_index(uri, "/", -1)
    for prefix in prefixes:
        encoded = F.when(uri.startswith(prefix), F.substring(uri, len(prefix) + 1, 1 << 30)
                         ).otherwise(encoded)
    return F.when(encoded.contains("%"), _decode(encoded)).otherwise(encoded)


def _scan(spark: SparkSession, path: str, pattern: str | None) -> DataFrame:
    # A fresh reader per scan: reader options would otherwise carry over.
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path)


def _visible(rel: Column, path_filter: Column | None) -> Column:
    """Not hidden (and passing ``path_filter``).

    Spark applies this at listing time, then again on every row; the cheap
    substring test keeps the per-row cost low: only a file URI holding "/_" or
    "/." needs its relative path decoded and tested.
    """
    uri = F.col("_metadata.file_path")
    suspicious = uri.contains("/_") | uri.contains("/.")
    cond = F.when(suspicious, ~rel.rlike(HIDDEN_COMPONENT)).otherwise(F.lit(True))
    return cond if path_filter is None else cond & path_filter


def read_lines(spark: SparkSession, path: str, *, pattern: str | None = None,
               path_filter=None, subfolder: str | None = None, keep_raw: bool = False) -> DataFrame:
    """Lines of every visible file under ``path``: ``file_path, value``.

    ``pattern`` is a glob on file names (``*.gz``); ``path_filter`` is a function
    from the relative-path column to a condition, evaluated at listing time.
    ``subfolder`` names a folder directly below ``path``: only its files are
    listed and read, with paths still relative to ``path``; without such a
    folder there are no lines. ``keep_raw`` adds ``raw``, the undecoded line. Fails with PATH_NOT_FOUND
    when ``path`` does not exist.
    """
    rel = relative_path(F.col("_metadata.file_path"), uri_prefixes(spark, path))
    cond = _visible(rel, path_filter(rel) if path_filter else None)
    listed = path
    if subfolder:
        cond &= rel.startswith(f"{subfolder}/")
        below = f"{path.rstrip('/')}/{subfolder}"
        if not WILDCARD.search(path) and exists(spark, below):
            listed = below
    df = _scan(spark, listed, pattern)
    cols = [rel.alias("file_path"), decoded("value").alias("value")]
    if keep_raw:
        cols.append(F.col("value").alias("raw"))
    return df.where(cond).select(*cols)


@F.pandas_udf(LongType())
def _index_in_split(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """0-based index of each line within its file split, in arrival order.

    Called once per partition with its batches in scan order; the last split
    seen is carried across batch boundaries.
    """
    last_uri, last_start, next_index = None, None, 0
    for uris, starts in batches:
        n = len(uris)
        if n == 0:
            yield pd.Series([], dtype="int64")
            continue
        u = uris.to_numpy(dtype=object)
        s = starts.to_numpy(dtype=np.int64)
        new_split = np.empty(n, dtype=bool)
        new_split[0] = not (u[0] == last_uri and s[0] == last_start)
        if n > 1:
            new_split[1:] = (u[1:] != u[:-1]) | (s[1:] != s[:-1])
        positions = np.arange(n, dtype=np.int64)
        split_begin = np.maximum.accumulate(np.where(new_split, positions, 0))
        index = positions - split_begin
        carried = np.cumsum(new_split) == 0
        index[carried] += next_index
        last_uri, last_start, next_index = u[-1], s[-1], int(index[-1]) + 1
        yield pd.Series(index)


def _never_split_bytes(spark: SparkSession) -> int:
    """Files up to this size always form a single split."""
    max_partition = spark.conf.get("spark.sql.files.maxPartitionBytes", "134217728")
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes", "4194304")
    return min(_bytes(max_partition), _bytes(open_cost))


def _bytes(value: str) -> int:
    value = value.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}
    for suffix in sorted(units, key=len, reverse=True):
        if value.endswith(suffix):
            return int(float(value[: -len(suffix)]) * units[suffix])
    return int(value)


def _split_offsets(scan: DataFrame) -> DataFrame | None:
    """For every split of ``scan``, the lines of its file before it; None if there is no split."""
    splits = (scan.groupBy(F.col("_metadata.file_path").alias("_uri"),
                           F.col("_metadata.file_block_start").alias("_start"))
              .agg(F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("_uri").orderBy("_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("_uri", "_start",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per split of a big file: small, but computed from a scan, so it
    # is kept for the count and the join (recomputed from lineage if an
    # executor holding it is lost).
    offsets = keep(offsets)
    count = offsets.count()
    if not count:
        release(offsets)
        return None
    return F.broadcast(offsets) if count <= _MAX_BROADCAST_OFFSETS else offsets


def read_numbered_lines(spark: SparkSession, path: str, *, pattern: str | None = None,
                        path_filter=None, keep_raw: bool = False) -> DataFrame:
    """Lines with their position: ``file_path, line_no, value`` (plus ``raw``).

    ``line_no`` is the 1-based position of the line in its file, counting every
    line. The numbering helper is marked non-deterministic so that no later
    filter is pushed below it and removes lines before they are counted.

    Files that may be split are read apart from the small ones. Spark derives
    the size of splits from all files of a scan, so the scan that counts the
    lines of splits must select the same files as the one that numbers them. A
    later split without a count fails the job.
    """
    prefixes = uri_prefixes(spark, path)
    rel = relative_path(F.col("_metadata.file_path"), prefixes)
    visible = _visible(rel, path_filter(rel) if path_filter else None)
    large = F.col("_metadata.file_size") > F.lit(_never_split_bytes(spark))
    index = _index_in_split.asNondeterministic()

    def numbered(files: Column) -> DataFrame:
        return _scan(spark, path, pattern).where(visible & files).select(
            rel.alias("file_path"),
            F.col("_metadata.file_path").alias("_uri"),
            F.col("_metadata.file_block_start").alias("_start"),
            index(F.col("_metadata.file_path"), F.col("_metadata.file_block_start")).alias("_idx"),
            F.col("value").alias("_raw"))

    offsets = _split_offsets(_scan(spark, path, pattern).where(visible & large))
    lines = numbered(~large).withColumn("_before", F.lit(0).cast("bigint"))
    if offsets is not None:
        missing = F.raise_error(F.concat(F.lit("no line count for an earlier part of "), "file_path"))
        offset = F.when(F.col("_start") == 0, F.lit(0)).otherwise(
            F.coalesce("_offset", missing.cast("bigint")))
        lines = lines.unionByName(numbered(large).join(offsets, ["_uri", "_start"], "left")
                                  .withColumn("_before", offset).drop("_offset"))
    cols = [F.col("file_path"), (F.col("_idx") + 1 + F.col("_before")).alias("line_no"),
            decoded("_raw").alias("value")]
    if keep_raw:
        cols.append(F.col("_raw").alias("raw"))
    return lines.select(*cols)


def list_files(spark: SparkSession, path: str, *, pattern: str | None = None,
               path_filter=None) -> DataFrame:
    """Visible files under ``path`` without reading them: ``file_path, length, modified``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.load(path)
    rel = relative_path(F.col("_metadata.file_path"), uri_prefixes(spark, path))
    cond = _visible(rel, path_filter(rel) if path_filter else None)
    return df.where(cond).select(rel.alias("file_path"), "length",
                                 F.col("modificationTime").alias("modified"))
