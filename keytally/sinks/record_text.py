"""Write record lines as text folders that the reading jobs can take as their input.

Every line stays in the ``dt=`` folder it came from, or at the top level, and
ends with LF. A folder gets as many files as its bytes need, each written by a
task of its own, so neither many small inputs nor one huge day decide the
size of the outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.errors import OutputExistsError, reraise_job_errors
from keytally.fs import exists, move_up

#: Bytes of text in one written file, line ends left out.
FILE_BYTES = 1 << 27

#: How Spark names the folder of rows without a partition value.
_NO_FOLDER = "dt=__HIVE_DEFAULT_PARTITION__"

_BYTE_ORDER_MARK = "\ufeff"


def write_record_folder(lines: DataFrame, path: str, *, run: Column, order: Sequence[str],
                        file_bytes: int = FILE_BYTES) -> None:
    """Write ``value`` of ``lines`` below ``path``, in the folder ``dt=<dt>`` or, for null, on top.

    Each folder gets at most one file more than its bytes divided by
    ``file_bytes``. Lines with equal ``run`` stay together in a file, where they are
    sorted by the columns ``order``; a run should hold a small part of a file.
    An existing ``path`` is refused and left untouched. The lines are computed
    twice: once for the sizes of the folders, of which the caller has as many
    as there are days, and once to be written.
    """
    spark = lines.sparkSession
    if exists(spark, path):
        raise OutputExistsError(f"PATH_ALREADY_EXISTS: output folder {path} already exists")
    with reraise_job_errors():
        sizes = lines.groupBy("dt").agg(F.sum(F.octet_length("value")).alias("n_bytes")).collect()
        firsts, total = [], 0
        for row in sizes:
            files = 1 + row["n_bytes"] // file_bytes
            firsts.append((row["dt"] or "", total, files))
            total += files
        files_of = spark.createDataFrame(firsts, "folder string, first int, files int")
        numbered = lines.join(F.broadcast(files_of), F.coalesce("dt", F.lit("")) == F.col("folder")).select(
            "dt", "value", *order, (F.col("first") + F.pmod(F.xxhash64(run), F.col("files"))).cast("int").alias("file"))
        placed = numbered.repartitionById(max(total, 1), "file").sortWithinPartitions("dt", *order)
        # Readers drop one byte order mark at the very start of a file, so a line
        # that begins with one gets a second when it comes first.
        first_row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
        value = F.when(first_row & F.col("value").startswith(_BYTE_ORDER_MARK),
                       F.concat(F.lit(_BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
        placed.select(value.alias("value"), "dt").write.mode("errorifexists").partitionBy("dt").text(path)
    move_up(spark, f"{path.rstrip('/')}/{_NO_FOLDER}")
