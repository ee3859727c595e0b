"""Files that tasks write and read themselves, on any store that pyarrow knows.

Used for formats that Spark has no writer for.  A task gives each file a new
name and reports it in its output rows, so files of failed or repeated attempts
are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def full_address(spark: SparkSession, folder: str) -> str:
    """``folder`` with its store: Spark takes a path without one to lie on the cluster's default store, a task cannot know which."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def new_file(folder: str, suffix: str) -> str:
    """Path of a file that does not exist yet, in a folder that does."""
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_output(path: str):
    store, path = _store(path)
    return store.open_output_stream(path, compression=None)


def open_input(path: str):
    """Random-access input; files on a local or mounted disk are mapped, not copied."""
    store, path = _store(path)
    if isinstance(store, fs.LocalFileSystem):
        import pyarrow as pa

        return pa.memory_map(path)
    return store.open_input_file(path)
