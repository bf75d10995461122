"""Deduplicate the log stream, regardless of how late events arrive.

A watermark would miss late duplicates or drop late new events, and deduplicating without one would keep the
whole log in the state store. Each micro-batch is checked against the output table instead. Duplicates share
a timestamp, so only the date partitions present in the batch need to be read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import EVENT_COLUMN_NAMES
from playmart.functions.times import DAY, LAST_MILLISECOND_OF_2099
from playmart.operators.keyed import deduplicate_new_keys
from playmart.schema import EVENT_FIELDS, Table
from playmart.scratch import materialize
from playmart.streaming.arrivals import stream_events
from playmart.streaming.sink import stream_into
from playmart.warehouse.exports import create_shallow_clone
from playmart.warehouse.store import Transaction, Warehouse

# Events without a valid timestamp go to the 1969-12-31 partition.
DISTINCT_EVENTS = Table(
    "distinct_events",
    {EVENT_COLUMN_NAMES[name]: data_type for name, data_type in EVENT_FIELDS.items()},
    day=f"date_from_unix_date(CAST(if(ts BETWEEN 0 AND {LAST_MILLISECOND_OF_2099}, ts DIV {DAY}, -1) AS INT))",
    lineage={"event_hash": "bigint"},
)


def _read_duplicate_candidates(change: Transaction, events: DataFrame) -> DataFrame:
    """Read the stored events whose day and hash match an event in the batch.

    The hash column is scanned first. Full rows are read only from partitions that contain a match.
    """
    if not change.parts(DISTINCT_EVENTS):
        return change.read(DISTINCT_EVENTS)

    def read_matching_events(hashes: DataFrame) -> DataFrame:
        days = [
            row.day.isoformat() for row in hashes.select("day").distinct().collect()
        ]
        return change.read(DISTINCT_EVENTS, days, lineage=True).join(
            hashes, "event_hash"
        )

    batch_hashes = events.select(expr(DISTINCT_EVENTS.day).alias("day"), "event_hash")
    matched_hashes = read_matching_events(
        materialize(batch_hashes.distinct(), "hashes")
    ).select(*batch_hashes.columns)
    return read_matching_events(materialize(matched_hashes, "hits"))


def _append_new_events(change: Transaction, events: DataFrame) -> None:
    event_hash = xxhash64(*events.columns)
    duplicate_candidates = _read_duplicate_candidates(
        change, events.withColumn("event_hash", event_hash)
    )
    new_events = deduplicate_new_keys(events, duplicate_candidates, events.columns)
    change.append(DISTINCT_EVENTS, new_events.withColumn("event_hash", event_hash))


def follow_distinct_events(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stream events into ``DISTINCT_EVENTS``, deduplicating on all 18 event fields with null-safe equality."""
    projected_events = events.select(*EVENT_FIELDS).withColumnsRenamed(
        EVENT_COLUMN_NAMES
    )
    return stream_into(
        warehouse,
        DISTINCT_EVENTS.name,
        projected_events,
        _append_new_events,
        interval=interval,
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deduplication over the log and return the distinct events."""
    warehouse = create_shallow_clone(spark, data_dir)
    follow_distinct_events(warehouse, stream_events(spark, data_dir)).awaitTermination()
    return warehouse.snapshot().read(DISTINCT_EVENTS)
