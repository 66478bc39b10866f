"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def iter_names_descending(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Lazily iterate over the names in a folder that match a glob pattern, in descending order."""
    fs, glob = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(glob) or []
    return (matches[i].getPath().getName() for i in reversed(range(len(matches))))


def list_data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Map a table's non-hidden file names to their sizes; empty if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    sizes = {status.getPath().getName(): status.getLen() for status in statuses}
    return {
        name: size for name, size in sizes.items() if not name.startswith(("_", "."))
    }


def fingerprint(file_sizes: Mapping[str, int]) -> str:
    """Hash a ``list_data_files`` result to detect added, removed or resized files."""
    return hashlib.sha256(repr(sorted(file_sizes.items())).encode()).hexdigest()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the content of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


class ManagedFolder:
    """A folder that this application creates under ``parent`` and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.path = f"{parent.rstrip('/')}/{name}"
        self._file_system, self._folder = _get_fs_and_path(spark, self.path)
        if self._file_system.exists(self._folder):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._folder)

    def remove(self) -> None:
        self._file_system.delete(self._folder, True)


class TemporaryFolder(ManagedFolder):
    """A new, uniquely named folder under ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system.deleteOnExit(self._folder)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._folder)
