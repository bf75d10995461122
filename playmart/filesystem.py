"""File utilities for any Hadoop-compatible filesystem configured on the Spark session."""

import threading
import uuid

from pyspark.sql import SparkSession

# Serialize renames across threads: unlike HDFS, the local filesystem overwrites an existing target.
_rename_lock = threading.Lock()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the filesystem scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename_no_overwrite(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename ``temp_path`` to ``path``, raising ``FileExistsError`` if the target already exists."""
    fs, source = _resolve(spark, temp_path)
    _, target = _resolve(spark, path)
    with _rename_lock:
        renamed = not fs.exists(target) and fs.rename(source, target)
    if not renamed:
        raise (
            FileExistsError(path)
            if fs.exists(target)
            else OSError(f"Could not move {temp_path} to {path}")
        )


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, so readers never see a partial write. An existing file is never overwritten."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_no_overwrite(spark, temp_path, path)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomic(spark, path, text.encode())


class UniqueDirectory:
    """A directory with a unique random name. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._storage, self._location = _resolve(spark, self.path)

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the directory, or only the ``child`` subdirectory if given."""
        self._storage.delete(
            self._location.suffix(f"/{child}") if child else self._location, True
        )
