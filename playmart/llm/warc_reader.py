"""Read WARC archives in parallel splits by verifying the chain of record boundaries.

A task that starts mid-file cannot rely on the first magic bytes it finds, because a payload may contain
nested archives. Instead, each task reports the offsets in its split that parse as records, along with their
successor offsets. Pointer jumping, first within each split and then across splits, finds the offsets that are
reachable from the start of the file. Only those are read as records.
"""

import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, sequence, struct

from playmart.executors import open_file
from playmart.llm.tasks import Columns, map_arrow_partitions
from playmart.llm.warc_format import GZIP_MAGIC, PLAIN_MAGIC, read_record
from playmart.operators.joins import skew_join
from playmart.scratch import materialize

SPLIT_BYTES = 4 << 20
BYTES_PER_TASK = 64 << 20

DAMAGED = "damaged"

_SPLIT_COLUMNS = ["path", "size", "offset"]


def _open(path: str) -> BinaryIO:
    return io.BufferedReader(open_file(path), 1 << 20)


def _iter_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, int, int, int]]:
    """Yield each row's path, file size and offset, plus the end of the split containing that offset."""
    for batch in batches:
        for path, size, offset in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            yield path, size, offset, min(
                offset - offset % split_bytes + split_bytes, size
            )


def _find_candidate_offsets(path: str, size: int, start: int, end: int) -> Columns:
    """Return the candidate record offsets in a split, each with the offset at which its chain exits the split."""
    compressed, successors = path.endswith(".gz"), {}
    magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
    with _open(path) as file:
        file.seek(start)
        for match in re.finditer(
            re.escape(magic), file.read(end - start + len(magic) - 1)
        ):
            if record := read_record(
                file, start + match.start(), size, compressed, with_block=False
            ):
                successors[start + match.start()] = record.successor
    offsets = np.array(list(successors), np.int64)
    targets = np.array(list(successors.values()), np.int64)
    while (is_candidate := np.isin(targets, offsets)).any():
        targets[is_candidate] = targets[np.searchsorted(offsets, targets[is_candidate])]
    exits_split = targets >= end
    return (
        [path] * exits_split.sum(),
        [size] * exits_split.sum(),
        offsets[exits_split],
        targets[exits_split],
    )


def _reachable(
    start_offsets: DataFrame, jumps: DataFrame, max_splits: int
) -> DataFrame:
    """Return the split entry offsets reachable from ``start_offsets``. Each iteration doubles the jump length."""

    def select_targets(df: DataFrame) -> DataFrame:
        return df.select("path", "size", col("target").alias("offset"))

    jumps = jumps.join(
        select_targets(jumps).union(start_offsets).distinct(),
        _SPLIT_COLUMNS,
        "left_semi",
    )
    reached = start_offsets
    for _ in range((max_splits - 1).bit_length()):
        jumps = materialize(jumps, "jumps")
        reached = materialize(
            reached.union(
                select_targets(jumps.join(reached, _SPLIT_COLUMNS, "left_semi"))
            ),
            "reached",
        )
        first_hop = jumps.withColumnsRenamed({"offset": "origin"}).withColumnsRenamed(
            {"target": "offset"}
        )
        jumps = first_hop.join(jumps, _SPLIT_COLUMNS).select(
            "path", "size", col("origin").alias("offset"), "target"
        )
    return reached


def _read_split_records(path: str, size: int, offset: int, end: int) -> Columns:
    """Read the records from a verified offset to the end of its split."""
    rows = []
    with _open(path) as file:
        while offset < end:
            record = read_record(file, offset, size, path.endswith(".gz"))
            if record is None:
                rows.append((path, offset, DAMAGED, None, None))
                break
            rows.append(
                (
                    path,
                    offset,
                    record.fields.get("warc-type"),
                    record.fields,
                    record.payload,
                )
            )
            offset = record.successor
    return list(zip(*rows))


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files under a path.

    Each row has the file ``path`` and the record's ``offset``, ``record_type``, header ``fields`` keyed by lowercase
    name, and ``payload``. Records may be larger than a split. If a record cannot be parsed, a single row of type
    ``damaged`` replaces the rest of that file. Empty files and directories produce no rows.
    """
    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = listing.filter(col("length") > 0).select(
        "path", col("length").alias("size")
    )
    splits_per_file = ceil(col("size") / split_bytes)
    n_splits, max_splits = (
        count or 1
        for count in files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
    )
    n_tasks = max(
        n_splits * split_bytes // BYTES_PER_TASK,
        min(n_splits, spark.sparkContext.defaultParallelism),
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _find_candidate_offsets(*split)
            for split in _iter_splits(batches, split_bytes)
        )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _read_split_records(*split) for split in _iter_splits(batches, split_bytes)
        )

    splits = files.withColumn(
        "offset", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    jumps = map_arrow_partitions(
        splits.repartition(n_tasks),
        find_candidates,
        "path string, size long, offset long, target long",
    )
    jumps = materialize(jumps.filter(col("target") < col("size")), "candidates")
    entry_offsets = _reachable(
        files.withColumn("offset", lit(0).cast("long")), jumps, max_splits
    )
    return map_arrow_partitions(
        entry_offsets.repartition(n_tasks),
        read_records,
        "path string, offset long, record_type string, fields map<string, string>, payload binary",
    )


def with_revisited(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add a ``revisited`` struct with ``columns`` of the response each record refers to, or null if there is none."""
    responses = records.filter(col("record_type") == "response")
    responses_by_id = responses.groupBy(
        col("fields")["warc-record-id"].alias("referent")
    ).agg(F.min(struct(*columns)).alias("revisited"))
    references = records.select(
        struct("*").alias("record"), col("fields")["warc-refers-to"].alias("referent")
    )
    joined = skew_join(
        references,
        responses_by_id,
        ["referent"],
        "left",
        salted_by=["record.path", "record.offset"],
    )
    return joined.select(
        col("record").withField("revisited", col("revisited")).alias("record")
    ).select("record.*")
