"""Helpers for writing files from tasks to shared storage, in formats that Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from playmart.executors import resolve_filesystem
from playmart.filesystem import list_child_names, qualify_path


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified path. Raise ``FileExistsError`` if it is not empty."""
    if list_child_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    qualified_path = qualify_path(spark, path)
    fs, dir_path = resolve_filesystem(qualified_path)
    fs.create_dir(dir_path)
    return qualified_path


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    A failed task leaves no partial output visible to readers, and a retried task overwrites its own file.
    """
    fs, dir_path = resolve_filesystem(folder)
    temp_path = f"{dir_path}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{dir_path}/{name}")
