"""Read and write token ids as compact binary files with random access.

An output directory contains ``tokens-NNNNNN.bin`` files, which together form the id stream in ``doc_id`` order,
and a Parquet index table, ``documents``, with each document's location. The index is committed last, so it marks
the output as complete. Each file consists of patched frame-of-reference (PFOR) blocks, the byte offsets of each
block's start and the last block's end (8 bytes each), the number of ids (8 bytes) and ``MAGIC``.
"""

import math
import os
import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    substring,
)

from playmart.executors import open_file
from playmart.filesystem import qualify_path
from playmart.llm.arrays import binary_array, lengths_to_offsets, run_start_mask
from playmart.llm.frame_of_reference import BLOCK, pack, unpack
from playmart.llm.storage import create_output_dir, whole_file
from playmart.llm.tasks import Columns, bounded_slices, map_arrow_partitions
from playmart.llm.word_encoder import TextEncoder, WordEncoder
from playmart.operators.ordered import with_running_total
from playmart.session import shuffle_partitions

MAGIC = b"PFORIDS1"

TEXT_BYTES_PER_FILE = 64 << 20
TEXT_BYTES_PER_BATCH = 4 << 20
IDS_PER_READ = 1 << 20

_FOOTER = struct.Struct("<Q8s")
_INDEX_SCHEMA = "doc_id long, file_no int, file_start long, n_tokens long"


def _file_name(file_no: int) -> str:
    return f"tokens-{file_no:06d}.bin"


class TokenFileWriter:
    """Streams token ids into packed blocks, buffering only the trailing partial block."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.zeros(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self.n_ids = 0

    def _write_blocks(self, ids: np.ndarray) -> None:
        packed, sizes = pack(ids, self._percentile)
        self._stream.write(packed)
        self._block_sizes.append(sizes)

    def append(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(ids, [len(ids) - len(ids) % BLOCK])
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        self._stream.write(
            lengths_to_offsets(np.concatenate(self._block_sizes))
            .astype("<i8")
            .tobytes()
        )
        self._stream.write(_FOOTER.pack(self.n_ids, MAGIC))


def read_ids(path: str, start: int, end: int) -> np.ndarray:
    """Return the token ids at positions ``[start, end)`` of a file, reading only the blocks that contain them."""
    with open_file(path) as file:
        footer_offset = file.size() - _FOOTER.size
        n_ids, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, footer_offset))
        if magic != MAGIC or not 0 <= start <= end <= n_ids:
            raise ValueError(f"{path} is no token file with ids {start} to {end}")
        index_offset = footer_offset - 8 * (math.ceil(n_ids / BLOCK) + 1)
        start_block = start // BLOCK
        end_block = math.ceil(end / BLOCK)
        offsets = np.frombuffer(
            file.read_at(
                8 * (end_block - start_block + 1), index_offset + 8 * start_block
            ),
            "<i8",
        )
        packed = np.frombuffer(
            file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
    return unpack(packed, offsets[:-1] - offsets[0])[
        start - start_block * BLOCK : end - start_block * BLOCK
    ]


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    end_id: int,
    by_word: bool,
    percentile: float,
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = (WordEncoder if by_word else TextEncoder)(definition.value)
    file_no = TaskContext.get().partitionId()
    with whole_file(folder, _file_name(file_no)) as stream:
        writer = TokenFileWriter(stream, percentile)
        for batch in chain([first_batch], batches):
            for chunk in bounded_slices(batch["text"], TEXT_BYTES_PER_BATCH):
                ids, offsets = encoder.encode(batch["text"][chunk])
                counts = np.diff(offsets) + 1
                starts = writer.n_ids + lengths_to_offsets(counts)[:-1]
                writer.append(np.insert(ids, offsets[1:], end_id))
                yield batch["doc_id"][chunk], np.full(
                    len(counts), file_no
                ), starts, counts
        writer.finish()


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    by_word: bool = False,
    percentile: float = 0.9,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> None:
    """Tokenize each text using a ``tokenizers`` file, append ``end_id``, and write the ids to a new directory.

    Set ``by_word`` if the tokenizer discards whitespace and splits words from punctuation. Each distinct word
    is then encoded once per task, which produces the same ids several times faster.

    Null or empty text is encoded as just ``end_id``, and long text is never truncated. Every row is written:
    null ``doc_id`` values sort last, and ties are ordered by text. Other columns are ignored, and empty input
    produces a directory with no token files.
    """
    spark = docs_df.sparkSession
    folder = create_output_dir(spark, path)
    df = docs_df.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    total_bytes = df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_files = max(
        math.ceil(total_bytes / text_bytes_per_file),
        spark.sparkContext.defaultParallelism,
    )
    id_asc = col("doc_id").asc_nulls_last()
    write_partition = partial(
        _write_file,
        folder=folder,
        definition=spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text("utf-8")
        ),
        end_id=end_id,
        by_word=by_word,
        percentile=percentile,
    )
    # Partitioning on a text prefix spreads duplicate ids across tasks and keeps full texts out of the sampled bounds.
    sorted_df = df.repartitionByRange(
        n_files, id_asc, substring("text", 1, 16)
    ).sortWithinPartitions(id_asc, "text")
    map_arrow_partitions(sorted_df, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/documents"
    )


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[Columns]:
    for batch in batches:
        file_no, starts, counts = (
            batch[name].to_numpy() for name in ("file_no", "file_start", "n_tokens")
        )
        offset_deltas = starts - lengths_to_offsets(counts)[:-1]
        read_boundaries = np.flatnonzero(
            run_start_mask(file_no, starts // IDS_PER_READ, offset_deltas)
        ).tolist()
        for first, last in pairwise([*read_boundaries, len(starts)]):
            offsets = lengths_to_offsets(counts[first:last])
            ids = read_ids(
                f"{folder}/{_file_name(file_no[first])}",
                starts[first],
                starts[first] + offsets[-1],
            )
            metadata = batch.select(["doc_id", "start", "n_tokens"])[first:last]
            yield *metadata.columns, binary_array(
                ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (its global offset in the id stream), ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian unsigned 32-bit integers that can be decoded with ``numpy.frombuffer``.
    """
    folder = qualify_path(spark, path)
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/documents")
    sizes_df = index_df.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))
    files_df = with_running_total(sizes_df, [], ["file_no"], col("size"), "end")
    docs_df = index_df.join(files_df, "file_no").withColumn(
        "start", col("end") - col("size") + col("file_start")
    )
    reads_df = docs_df.repartition(
        shuffle_partitions(spark), "file_no", floor(col("file_start") / IDS_PER_READ)
    )
    return map_arrow_partitions(
        reads_df.sortWithinPartitions("start"),
        partial(_read_documents, folder=folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )
