"""Helpers for Python code on executors: library distribution and shared storage access."""

import io
import threading
import zipfile
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from playmart.filesystem import write_bytes_atomic
from playmart.scratch import scratch_path

_ARCHIVE = "playmart-library.zip"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library's source to the executors once, so it does not need to be installed on them."""
    with _ship_lock:
        if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{scratch_path(spark, 'library', lasting=True)}/{_ARCHIVE}"
        write_bytes_atomic(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = resolve_filesystem(uri)
    return fs.open_input_file(path)
