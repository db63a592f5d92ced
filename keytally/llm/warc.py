"""Write web pages to WARC archives in parallel, and read them back.

Records are range-sorted by page, so the archives come out the same however
often a job runs. Every task writes its range to files that roll over once
they are large enough compressed; headers and digests are made anew from the
payloads. Among pages with equal payloads the first is stored as a response
and the others as revisits that refer to it.

Files appear under their final names only when complete, and a manifest table
with a row per file is written last: files that it does not list do not count.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from keytally.llm.files import checkpointed, committed, file_system, new_folder
from keytally.llm.texts import table, utf8

MANIFEST = "file string, records long, bytes long, sha256 string"
PAGES = ("page_id long, url string, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None) -> str:
    """The same for a page in every run, so that revisits can refer to it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           revisit: bool, date: str) -> bytes:
    """A WARC/1.1 record of an HTTP response; a revisit has its headers without the payload."""
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    if not revisit:
        block += payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Page-ID": "" if page_id is None else str(page_id),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to),
                    "WARC-Refers-To-Page-ID": str(refers_to)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def with_first_copy(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages as ``page_id, url, payload, refers_to``.

    ``refers_to`` is the smallest ``page_id`` with an equal payload, or null
    where that is the page itself or the payload has under ``least_bytes``
    bytes. A page without an id can refer to others but not be referred to.
    Rows that repeat the smallest id are all responses.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Partial minima leave a row per payload and task, so copies in any number do not pile up;
    # only payloads that occur more than once have to meet their pages again.
    first = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").drop("copies"))
    # As a table its size is known, so Spark sends a small one to the pages and shuffles only for a large one.
    target = new_folder(pages.sparkSession, "copied-payloads")
    first.write.parquet(target)
    first = pages.sparkSession.read.parquet(target)
    return rows.join(first, "digest", "left").select(
        "page_id", "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def shard_borders(pages: DataFrame, file_bytes: int) -> np.ndarray:
    """The ids at which a new shard begins, by the exact rank of every id.

    They follow from the pages alone, however these are partitioned. A shard has
    about two files' worth of payload, or a 64th of all pages where that is less. Only
    ids are sorted; one id in some thousands comes to the driver.
    """
    rows, size = pages.agg(F.count("page_id"), F.sum(F.octet_length("html"))).first()
    each = max(1, min(-(-rows // 64), 2 * file_bytes * rows // max(1, size or 0)))
    ids = checkpointed(pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long")).orderBy("page_id"))
    # After the checkpoint each partition keeps its rows and their order.
    ids = ids.select("page_id", F.spark_partition_id().alias("part"),
                     F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
    before, starts = 0, []
    for part, count in sorted(map(tuple, ids.groupBy("part").count().collect())):
        starts.append((part, before))
        before += count
    if not starts:
        return np.zeros(0, np.int64)
    ranked = ids.join(F.broadcast(pages.sparkSession.createDataFrame(starts, "part int, before long")), "part")
    rank = F.col("before") + F.col("place")
    found = ranked.where((rank > 0) & (rank % each == 0)).select("page_id").distinct().collect()
    return np.array(sorted(row["page_id"] for row in found), np.int64)


def write_archives(pages: DataFrame, folder: str, *, file_bytes: int = 1 << 30,
                   least_bytes: int = 0, date: str = DATE) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) to a new folder.

    A null ``html`` is an empty payload; other columns are ignored. A file ends
    after the record that fills ``file_bytes``, compressed; each record is a
    gzip member of its own. ``date`` stands in every record, since the rows
    don't say when a page was fetched. Equal pages give equal files, whatever
    their order and partitions.
    """
    borders = shard_borders(pages, file_bytes)

    @F.arrow_udf(IntegerType())
    def shard(ids: pa.Array) -> pa.Array:
        """The number of borders up to each id; pages without one come first."""
        return pa.array(np.searchsorted(borders, ids.fill_null(-1 << 63).to_numpy(zero_copy_only=False), "right"),
                        pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(
            batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)),
            batch.column(3).to_pylist(), strict=True))
        following, number = next(rows, None), 0
        while following:
            name = f"pages-{TaskContext.get().partitionId():06d}-{number:04d}.warc.gz"
            records, size, checksum = 0, 0, hashlib.sha256()
            with committed(folder, name) as out:
                while following and size < file_bytes:
                    page_id, url, payload, refers_to = following
                    member = zlib.compress(record(page_id, url, payload, refers_to,
                                                  refers_to is not None, date), 6, 31)
                    out.write(member)
                    checksum.update(member)
                    records, size = records + 1, size + len(member)
                    following = next(rows, None)
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records], "bytes": [size],
                                              "sha256": [checksum.hexdigest()]})
            number += 1

    (with_first_copy(pages, least_bytes)
     .repartitionById(len(borders) + 1, shard(F.col("page_id").cast("long")))
     .sortWithinPartitions("page_id", "url", "payload")
     .mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest"))


def records(stream: pa.NativeFile, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The decompressed gzip members of a file, one by one."""
    data, inflater, parts = stream.read(chunk), zlib.decompressobj(31), []
    while data:
        parts.append(inflater.decompress(data))
        data = inflater.unused_data
        if inflater.eof:
            yield b"".join(parts)
            inflater, parts = zlib.decompressobj(31), []
        data = data or stream.read(chunk)
    if any(parts):
        raise ValueError("the archive ends within a record")


def parse(data: bytes) -> tuple:
    """A record as a row of ``PAGES``; its lengths and digests are checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    if rest[len(block):] != b"\r\n\r\n" or headers["WARC-Block-Digest"] != f"sha1:{digest(block)}":
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    revisit, stated = headers["WARC-Type"] == "revisit", headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload), digest(payload)) != (length, stated):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    number = [int(headers[name]) if name in headers else None
              for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")]
    return (number[0], headers.get("WARC-Target-URI"), length, stated, headers["WARC-Type"],
            number[1], None if revisit else payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that a folder's manifest lists, a row each.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of
    revisits, whose own ``payload`` is null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for data in records(stream):
                        rows.append(parse(data))
                        size += len(data)
                        if size > 1 << 24:
                            yield as_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        fields = [field.split() for field in PAGES.split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, types[kind]) for column, (_, kind) in
             zip(zip(*rows, strict=True), fields, strict=True)], names=[name for name, _ in fields])

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(run, PAGES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives in the shared folder and read back from them."""
    target = new_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), target)
    return read_archives(spark, target).drop("url", "payload")
