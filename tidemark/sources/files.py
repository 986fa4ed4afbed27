"""Lightweight metadata operations on any Hadoop-compatible file system available to Spark."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since the catalog resolves relative paths against its warehouse."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that ``pyarrow.fs`` can open on any executor."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    return re.sub(r"^s3a:", "s3:", uri)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list for a missing directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    file_system, target = _get_filesystem_and_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _get_filesystem_and_path(spark, path)[1], target
    ):
        raise OSError(f"Can't rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    file_system, target = _get_filesystem_and_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, target):
        raise FileExistsError(path)


class UniqueFolder:
    """A new, uniquely named directory. Only its creator can delete it or its subdirectories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._hadoop_path = _get_filesystem_and_path(
            spark, self.path
        )

    def remove(self, subdir: str = "") -> None:
        """Recursively delete the directory, or only ``subdir`` if given."""
        self._file_system.delete(
            self._hadoop_path.suffix(subdir and f"/{subdir}"), True
        )


class TemporaryFolder(UniqueFolder):
    """A temporary directory, deleted explicitly or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent, "scratch")
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self, subdir: str = "") -> None:
        super().remove(subdir)
        if not subdir:
            self._file_system.cancelDeleteOnExit(self._hadoop_path)
