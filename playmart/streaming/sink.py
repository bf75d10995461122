"""Commit streaming micro-batches to a warehouse with exactly-once semantics."""

import uuid
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playmart.scratch import scratch_scope
from playmart.warehouse.maintenance import compact
from playmart.warehouse.manifest import WriteConflict
from playmart.warehouse.store import Transaction, Warehouse

BatchHandler = Callable[[Transaction, DataFrame], None]

# Each micro-batch adds directories. Compact them periodically so the manifest does not grow with the batch count.
BATCHES_PER_COMPACTION = 50


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``5 minutes``), or stops once caught up if unset."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint).start()


def stream_into(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    apply_batch: BatchHandler,
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``apply_batch`` on each micro-batch inside a transaction.

    The batch ID is committed with the data, so replaying a batch after a crash is idempotent. The checkpoint
    is scoped to the warehouse and ``name``: restarting the same stream resumes it, but after a warehouse
    reset it starts from the first file.
    """
    progress_key = f"stream {name}"
    if progress_key not in warehouse.snapshot().manifest.notes:
        with warehouse.transaction() as change:
            change.manifest.notes[progress_key] = {
                "checkpoint": f"_streams/{name}-{uuid.uuid4().hex}",
                "batch": -1,
            }
    checkpoint = warehouse.snapshot().manifest.notes[progress_key]["checkpoint"]

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        change = warehouse.begin()
        progress = change.manifest.notes.get(progress_key)
        if progress is None or progress["checkpoint"] != checkpoint:
            raise RuntimeError(
                f"The warehouse was reset while the stream {name} was running."
            )
        if batch_id <= progress["batch"]:
            # The batch is already committed, but must still be evaluated for Spark to save aggregation state.
            batch.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope():
            apply_batch(change, batch)
        progress["batch"] = batch_id
        change.commit()
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in change.tables_written:
                with suppress(WriteConflict):
                    compact(warehouse, table)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return start(writer, f"{warehouse.root}/{checkpoint}", interval)
