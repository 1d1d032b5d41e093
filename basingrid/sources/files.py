"""Folder listing and small metadata file I/O on any file system that Spark supports."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import closing
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILES_PER_BATCH = 10_000


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


class HadoopFolder:
    """A folder on the session's Hadoop file system. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI, in the form Spark uses."""
        return self._files.makeQualified(self._root).toString().rstrip("/")

    def names(self, pattern: str) -> list[str]:
        """List the entry names that match a glob pattern; empty if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        glob_filter = _get_jvm_class(self._spark, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._root, glob_filter)
        ]

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at this relative path."""
        return self._files.exists(self._root.suffix(f"/{name}"))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._root.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file, failing if it exists."""
        with closing(
            self._files.create(self._root.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(bytearray(text.encode()))


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(quote(path.replace("s3a:", "s3:"), ":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a path returned by ``list_files`` for byte-range reads within a task."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def iter_file_names(folder_uri: str) -> Iterator[str]:
    """Yield the file names in a folder, non-recursively, including empty and hidden files.

    Local and mounted folders are listed lazily. On other file systems, PyArrow loads the full
    listing at once.
    """
    fs, fs_path = _resolve_filesystem(folder_uri)
    if isinstance(fs, pyarrow.fs.LocalFileSystem):
        with os.scandir(fs_path) as entries:
            for entry in entries:
                if (
                    entry.is_file(follow_symlinks=False)
                    or fs.get_file_info(entry.path).is_file
                ):
                    yield entry.name
    else:
        entries = fs.get_file_info(pyarrow.fs.FileSelector(fs_path, recursive=False))
        yield from (entry.base_name for entry in entries if entry.is_file)


def list_files(
    spark: SparkSession, folder: str, extension: str | None = None
) -> DataFrame:
    """List the files in a folder, optionally filtered by an exact match on the last extension.

    Returns ``file_name`` and ``path`` columns. The listing runs on an executor, is non-recursive
    and opens no files. Spark's ``binaryFile`` source is avoided because it holds the listing in its
    file index and skips empty and hidden files.
    """
    if extension is not None and not re.fullmatch(r"\.\w+", extension):
        raise ValueError(
            f"Expected a single extension such as '.tif', not {extension!r}"
        )
    uri = HadoopFolder(spark, folder).uri()

    def iter_name_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batched(iter_file_names(uri), _FILES_PER_BATCH):
            yield pa.record_batch({"file_name": list(batch)})

    return (
        spark.range(0, 1, numPartitions=1)
        .mapInArrow(iter_name_batches, "file_name string")
        .filter(F.col("file_name").endswith(extension or ""))
        .withColumn("path", F.concat(F.lit(f"{uri}/"), "file_name"))
    )
