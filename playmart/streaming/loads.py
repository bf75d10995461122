"""Streaming loads for the star schema. Results do not depend on micro-batch boundaries or arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import is_play
from playmart.operators.joins import narrowed_to
from playmart.plans import merge
from playmart.plans.screening import validate_log_events, validate_song_files
from playmart.schema import (
    ARTISTS,
    REJECTS,
    SONG_FILES,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    Table,
)
from playmart.scratch import materialize
from playmart.session import run_concurrently
from playmart.sources.tables import table_path
from playmart.star.catalog import with_artist_name, get_first_dimension_rows
from playmart.star.facts import REPEATED_TEXTS, build_facts
from playmart.star.play_times import list_play_days
from playmart.star.plays import valid_plays
from playmart.star.users import build_user_updates
from playmart.streaming.arrivals import stream_events, stream_song_files
from playmart.streaming.sink import stream_into
from playmart.warehouse.exports import create_shallow_clone
from playmart.warehouse.store import Transaction, Warehouse


def _add_plays(change: Transaction, events: DataFrame) -> None:
    validated = validate_log_events(events)
    facts = build_facts(
        validated.accepted,
        change.read(SONGS),
        change.read(ARTISTS),
        change.last_id(SONGPLAYS),
    )
    # The facts are already materialized, so reading timestamps from them is cheaper than from the batch.
    writes = {
        SONGPLAYS.name: lambda: change.append(
            SONGPLAYS, facts, distinct_keys=True, repetitive=REPEATED_TEXTS
        ),
        TIME.name: lambda: merge.add_times(change, facts, list_play_days(facts)),
        REJECTS.name: lambda: change.append(
            REJECTS, validated.rejected.hint("rebalance")
        ),
    }
    run_concurrently(change.spark, writes)


def follow_plays(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stream plays into the fact table and time dimension. Invalid plays go to the rejects table."""
    return stream_into(
        warehouse, "plays", events.filter(is_play()), _add_plays, interval=interval
    )


def _upsert_users(change: Transaction, offers: DataFrame) -> None:
    """Upsert only new or changed users.

    Rows inserted by this stream are replaced in full, because an earlier play may have arrived late.
    For other existing users, only ``level`` is updated.
    """
    offers = materialize(offers, "offers")
    existing = narrowed_to(change.read(USERS, lineage=True), offers, USERS.key)
    joined = offers.alias("new").join(
        existing.alias("old"), col("new.user_id") == col("old.user_id"), "left"
    )
    is_streamed = col("old.user_id").isNull() | col("old.streamed").eqNullSafe(True)
    new_row, old_row = (
        struct(*(f"{side}.{name}" for name in USERS.columns)) for side in ("new", "old")
    )
    merged_row = when(is_streamed, new_row).otherwise(
        old_row.withField("level", col("new.level"))
    )
    changed_users = joined.filter(merged_row != old_row).select(
        merged_row.alias("user"), is_streamed.alias("streamed")
    )
    change.upsert(USERS, changed_users.select("user.*", "streamed"), distinct_keys=True)


def follow_users(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Insert new users and update the tier of existing ones.

    The state store holds one small row per user, with the first and last play so far, ordered by file and line.
    """
    user_updates = build_user_updates(valid_plays(events))
    return stream_into(
        warehouse,
        "users",
        user_updates,
        _upsert_users,
        output_mode="update",
        interval=interval,
    )


def _upsert_earliest_records(
    change: Transaction, table: Table, records: DataFrame
) -> None:
    """Insert new keys, and replace a row inserted by this stream if the incoming file path sorts earlier."""
    candidates = get_first_dimension_rows(records, table).withColumnRenamed(
        "file_path", "streamed_from"
    )
    existing = narrowed_to(change.read(table, lineage=True), records, table.key)
    existing_sources = existing.select(
        *table.key, col("streamed_from").alias("held_by"), lit(True).alias("held")
    )
    is_new = col("held").isNull()
    is_earlier = col("streamed_from") < col("held_by")
    upserts = materialize(
        candidates.join(existing_sources, list(table.key), "left").filter(
            is_new | is_earlier
        ),
        "offers",
    )
    change.upsert(table, upserts.filter(is_earlier), distinct_keys=True)
    change.append(table, upserts.filter(is_new), distinct_keys=True)


def _add_catalog(change: Transaction, files: DataFrame) -> None:
    validated = validate_song_files(files)
    writes = {
        table.name: partial(_upsert_earliest_records, change, table, validated.accepted)
        for table in (SONGS, ARTISTS)
    }
    writes[REJECTS.name] = partial(
        change.append, REJECTS, validated.rejected.hint("rebalance")
    )
    run_concurrently(change.spark, writes)


def follow_catalog(
    warehouse: Warehouse, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Add songs and artists as files arrive, keeping the record with the smallest file path for each new ID."""
    return stream_into(warehouse, "catalog", files, _add_catalog, interval=interval)


def stream_load_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into an empty fact table, using the stored catalog for lookups, and return the facts."""
    warehouse = create_shallow_clone(spark, data_dir, SONGS, ARTISTS)
    follow_plays(warehouse, stream_events(spark, data_dir)).awaitTermination()
    return warehouse.snapshot().read(SONGPLAYS, lineage=True)


def stream_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a shallow clone of the users table and return the result."""
    warehouse = create_shallow_clone(spark, data_dir, USERS)
    follow_users(warehouse, stream_events(spark, data_dir)).awaitTermination()
    return warehouse.snapshot().read(USERS)


def stream_ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw song files into a shallow clone of the catalog and return its songs with artist names."""
    warehouse = create_shallow_clone(spark, data_dir, SONGS, ARTISTS)
    follow_catalog(
        warehouse, stream_song_files(spark, table_path(data_dir, SONG_FILES))
    ).awaitTermination()
    snapshot = warehouse.snapshot()
    return with_artist_name(snapshot.read(SONGS), snapshot.read(ARTISTS), "left")
