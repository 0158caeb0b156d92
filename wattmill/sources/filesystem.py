"""Small-file I/O and directory listing on any file system supported by the cluster's Hadoop client.

Intended for marker files, configuration and other small files. Tables are read and written by Spark.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from wattmill.errors import InputError


class FileInfo(NamedTuple):
    """A file's path and its size in bytes."""

    path: str
    size: int


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, matching the format of Spark's file listings."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match ``pattern``."""
    fs, hadoop_path = _locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_data_files(spark: SparkSession, path: str) -> Iterator[FileInfo]:
    """Lazily and recursively list the files that Spark would read from a path or glob pattern."""

    def walk(statuses: Iterable[JavaObject]) -> Iterator[FileInfo]:
        for status in statuses:
            entry_path = status.getPath().toString()
            if not entry_path.rpartition("/")[2].startswith(("_", ".")):
                yield from (
                    [FileInfo(entry_path, status.getLen())]
                    if status.isFile()
                    else walk(list_children(status.getPath()))
                )

    def list_children(folder: JavaObject) -> Iterator[JavaObject]:
        statuses = fs.listStatusIterator(folder)
        while statuses.hasNext():
            yield statuses.next()

    fs, hadoop_path = _locate(spark, path)
    return walk(
        list_children(hadoop_path)
        if fs.exists(hadoop_path)
        else fs.globStatus(hadoop_path) or []
    )


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first path from :func:`list_data_files`, or None if there are no data files."""
    return next((file.path for file in list_data_files(spark, path)), None)


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if ``path`` contains data that does not look like previous Spark output."""
    sample_file = first_data_file(spark, path)
    if sample_file and not sample_file.rpartition("/")[2].startswith("part-"):
        raise InputError(
            f"Will not replace {path}, because Spark did not write {sample_file}."
        )


def read_bytes(spark: SparkSession, path: str, count: int | None = None) -> bytes:
    """Read a small file in full, or the first ``count`` bytes of a file of any size."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if count is None else stream.readNBytes(count)
        )
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    write_chunks(spark, path, [text.encode()])


def write_chunks(spark: SparkSession, path: str, pieces: Iterable[bytes]) -> None:
    """Write a file in chunks, creating parent directories as needed."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        for chunk in pieces:
            stream.write(chunk)
    finally:
        stream.close()


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, uuid4().hex)
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
