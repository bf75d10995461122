"""List files recursively and read the hidden files that Spark's file sources skip.

Spark ignores files and directories whose names start with ``_`` or ``.``, and returns no rows for empty files. A
load must account for all of them. Listing runs on the executors, so paths are never collected in one process.
"""

import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from playmart.executors import resolve_filesystem, open_file, ship_library
from playmart.filesystem import exists, qualify_path
from playmart.scratch import materialize

# Entries are repartitioned after each level up to this depth; tasks then list the rest recursively.
_PARALLEL_LISTING_DEPTH = 2

_ROWS_PER_BATCH = 1024

# Metadata files created by Hadoop writers: job success markers and checksums.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _list_entries(folder: str, to_the_end: bool) -> Iterator[dict]:
    fs, path = resolve_filesystem(folder)
    if fs.get_file_info(path).is_file:
        yield {"file_path": folder, "is_folder": False}
        return
    for file_info in fs.get_file_info(FileSelector(path)):
        entry = {
            "file_path": f"{folder}/{file_info.base_name}",
            "is_folder": file_info.type == FileType.Directory,
        }
        if entry["is_folder"] and to_the_end:
            yield from _list_entries(entry["file_path"], to_the_end)
        elif not _METADATA_FILE_PATTERN.fullmatch(file_info.base_name):
            yield entry


def _expand_directories(
    batches: Iterator[pa.RecordBatch], to_the_end: bool
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        entry
        for row in _iter_rows(batches)
        for entry in (
            _list_entries(row["file_path"], to_the_end) if row["is_folder"] else [row]
        )
    )


def list_files(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """Recursively list each file's ``file_path`` and whether it is ``hidden`` from Spark's file sources."""
    if not exists(spark, root):
        raise FileNotFoundError(f"[PATH_NOT_FOUND] There is no folder {root}")
    ship_library(spark)
    root = qualify_path(spark, root)
    entries_df = spark.sql(
        "SELECT :root AS file_path, true AS is_folder", args={"root": root}
    )
    for depth in range(_PARALLEL_LISTING_DEPTH + 1):
        if depth:
            entries_df = entries_df.repartition(
                spark.sparkContext.defaultParallelism, "file_path"
            )
        expand = partial(
            _expand_directories, to_the_end=depth == _PARALLEL_LISTING_DEPTH
        )
        entries_df = entries_df.mapInArrow(
            expand, "file_path string, is_folder boolean"
        )
    is_hidden = substr("file_path", lit(len(root) + 1)).rlike("/[_.]")
    files_df = entries_df.filter(col("file_path").endswith(suffix))
    return materialize(
        files_df.select("file_path", is_hidden.alias("hidden")), "listing"
    )


def _open_text(file_path: str, newline: str | None) -> io.TextIOWrapper:
    return io.TextIOWrapper(
        open_file(file_path), "utf-8-sig", errors="replace", newline=newline
    )


def _read_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        with _open_text(row["file_path"], newline="") as file:
            yield pa.RecordBatch.from_pylist([row | {"content": file.read()}])


def _read_file_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        with _open_text(row["file_path"], newline=None) as file:
            yield from _to_record_batches(
                row | {"block": 0, "line": line.removesuffix("\n")} for line in file
            )


def with_hidden_files(df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Union a whole-file or line scan with the listing's hidden files, read with the same schema."""
    hidden_df = listing_df.filter("hidden").select("file_path")
    if hidden_df.isEmpty():
        return df
    paths_df = hidden_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    return df.union(
        paths_df.mapInArrow(
            _read_whole_files if "content" in df.columns else _read_file_lines,
            df.schema,
        )
    )
