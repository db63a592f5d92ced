"""Small file-system queries through the session's Hadoop configuration.

Paths may live on any file system Spark is configured for (local, HDFS, object
stores); the checks go through Hadoop's ``FileSystem`` so they see the same
paths the jobs read and write.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it does not exist)."""
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [str(status.getPath().getName()) for status in fs.listStatus(hpath)]


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds the ``_SUCCESS`` marker of a committed Spark job."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def move_up(spark: SparkSession, folder: str) -> None:
    """Move the files of ``folder``, if it exists, into its parent and remove the empty folder.

    Only for folders that the same job has just written.
    """
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return
    for status in fs.listStatus(hpath):
        source = status.getPath()
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath.getParent(), source.getName())
        if not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")
    fs.delete(hpath, False)
