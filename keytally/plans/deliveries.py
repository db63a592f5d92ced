"""What arrived: files and lines per day and host of a record folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.plans.days import folder_day
from keytally.sources.text import list_files, read_lines

_HOST = r"^dt=[^/]*/([^/]+)/"


def host_deliveries(spark: SparkSession, host_folders: str) -> DataFrame:
    """``day, host, n_files, n_lines`` for every day and host, with zeros where nothing arrived.

    ``host_folders`` is a glob such as ``/data/products/dt=*/host-*``. Days run
    from the first to the last ``dt=`` date of a file found, hosts are the names
    of the folders below the days. Files outside a host's folder, and those in a
    ``dt=`` folder that names no date, do not count. Neither does a file of zero bytes,
    which delivers nothing.
    """
    def places(files: DataFrame) -> DataFrame:
        path = F.col("file_path")
        return files.select(folder_day(path).alias("day"), F.regexp_extract(path, _HOST, 1).alias("host")
                            ).where("day IS NOT NULL AND host != ''")

    files = places(list_files(spark, host_folders)).groupBy("day", "host").agg(
        F.count(F.lit(1)).alias("n_files"), F.lit(0).cast("bigint").alias("n_lines"))
    lines = places(read_lines(spark, host_folders)).groupBy("day", "host").agg(
        F.lit(0).cast("bigint").alias("n_files"), F.count(F.lit(1)).alias("n_lines"))
    # One row of zeros for every day and host: the calendar between the first and
    # the last day, repeated for each host.
    first, last = (files.agg(edge("day")).scalar() for edge in (F.min, F.max))
    nothing = F.lit(0).cast("bigint")
    calendar = files.select("host").distinct().select(
        F.explode(F.sequence(first, last)).alias("day"), "host", nothing.alias("n_files"), nothing.alias("n_lines"))
    return (files.unionByName(lines).unionByName(calendar).groupBy("day", "host")
            .agg(F.sum("n_files").alias("n_files"), F.sum("n_lines").alias("n_lines")).orderBy("day", "host"))
