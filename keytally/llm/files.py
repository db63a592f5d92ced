"""Folders that all executors share, and files that tasks write there themselves."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a new temporary folder takes its place for a local
    session. A cluster has no folder that all its machines are sure to share, so there the
    setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a folder that does not exist yet, in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df`` computed now and kept in the shared folder, without their lineage."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def file_system(path: str) -> tuple[FileSystem, str]:
    """The Arrow file system of a path or URI, and the path in it."""
    if re.match(r"file:/(?!/)", path):
        path = path.removeprefix("file:")
    if re.match(r"[a-z][a-z0-9+.-]+:", path, re.IGNORECASE):
        return FileSystem.from_uri(path)
    return LocalFileSystem(), path


@contextmanager
def committed(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A file that appears as ``folder/name`` once it is written to its end.

    It is written under a name of this attempt alone. A task that runs twice
    therefore never shows half a file, and its later copy replaces the earlier.
    """
    files, root = file_system(folder)
    files.create_dir(root, recursive=True)
    temporary = f"{root}/_{name}.{uuid.uuid4().hex}"
    try:
        with files.open_output_stream(temporary, compression=None) as out:
            yield out
    except BaseException:
        files.delete_file(temporary)
        raise
    files.move(temporary, f"{root}/{name}")
