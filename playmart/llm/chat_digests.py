"""Audit formatted conversations by parsing them and hashing their turns and the text that contributes to the loss."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, concat, length, lit, size, transform

from playmart.llm.chat import INSTRUCT, ChatTemplate, extract_loss_text, parse_turns
from playmart.llm.tasks import BATCH_SIZE, Columns, bounded_slices, map_arrow_partitions

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_VALIDATION_SCHEMA = "n_violations long, complete boolean"
_ROWS_PER_BATCH = 4096


def _digest(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_violations = 0
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss"])
        formatted_chars += part["formatted_chars"]
        n_violations += part["n_violations"]
    digests = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return *digests, n_violations, part["complete"]


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["turns"], BATCH_SIZE)
    )
    parts = (part for chunk in chunks for part in chunk.to_pylist())
    digests = (
        _digest(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield list(zip(*rows))


def chat_digests(formatted: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Return one row of digests per conversation in the output of ``format_chats``.

    ``turns_sha256`` hashes each parsed turn's role and text, each followed by a newline. ``loss_sha256`` hashes
    the unescaped text selected by the loss mask. Both are computed incrementally, one part at a time.
    """
    parsed = formatted.withColumn("parsed", parse_turns(col("formatted"), template))
    lines = transform(
        "parsed", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts = parsed.select(
        col("conv_id").cast("long"),
        "part",
        size("parsed").alias("n_turns"),
        array_join(lines, "").alias("turns"),
        extract_loss_text(col("segments")).alias("loss"),
        length("formatted").alias("formatted_chars"),
        size("violations").alias("n_violations"),
        "ends",
        "complete",
    )
    is_single_part = (col("part") == 0) & col("ends")
    multi_part = (
        parts.filter(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_arrow_partitions(
        parts.filter(is_single_part).union(multi_part),
        _digest_conversations,
        f"{_DIGEST_SCHEMA}, {_VALIDATION_SCHEMA}",
    )
