"""Incremental loads into an existing warehouse. Loads are idempotent: replaying a batch changes nothing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from playmart.operators.keyed import union_all
from playmart.plans import merge
from playmart.plans.reporting import LoadReport, loading, write_validated_source
from playmart.plans.screening import (
    read_catalog_source,
    read_log_source,
    validate_facts,
)
from playmart.schema import (
    ARTISTS,
    LOG_EVENTS,
    SONG_RECORDS,
    SONGPLAY_BATCHES,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)
from playmart.sources.tables import read_table, table_path
from playmart.star.facts import Matcher, match_loosely
from playmart.star.play_times import list_play_days
from playmart.star.plays import read_plays
from playmart.warehouse.exports import create_shallow_clone
from playmart.warehouse.store import Snapshot, Warehouse


def merge_catalog(
    warehouse: Warehouse, source: str, tables: tuple[Table, ...] = (SONGS, ARTISTS)
) -> LoadReport:
    """Atomically insert the new songs and artists at ``source``. Existing rows are never updated."""
    with loading(warehouse, "catalog") as txn:
        batch = read_catalog_source(warehouse.spark, source)
        writers = {
            table.name: partial(merge.add_catalog_rows, txn, table, batch.accepted)
            for table in tables
        }
        return write_validated_source(txn, "catalog", batch, writers)


def merge_logs(
    warehouse: Warehouse, source: str, match: Matcher = match_loosely
) -> LoadReport:
    """Atomically merge the logs at ``source`` into the time, users and songplays tables.

    For the two large tables, time and songplays, only the day partitions present in the batch are read.
    """
    with loading(warehouse, "logs") as txn:
        batch = read_log_source(warehouse.spark, source)
        plays = batch.accepted
        days = list_play_days(batch.accepted)
        writers = {
            SONGPLAYS.name: partial(merge.add_unseen_plays, txn, plays, days, match),
            TIME.name: partial(merge.add_times, txn, plays, days),
            USERS.name: partial(merge.update_users, txn, plays),
        }
        return write_validated_source(txn, "logs", batch, writers)


def merge_sources(
    warehouse: Warehouse,
    catalog_source: str,
    log_source: str,
    match: Matcher = match_loosely,
) -> list[LoadReport]:
    """Merge the catalog and then the logs, so that plays can match songs from the same batch."""
    return [
        merge_catalog(warehouse, catalog_source),
        merge_logs(warehouse, log_source, match),
    ]


def merge_facts(warehouse: Warehouse, incoming: DataFrame) -> LoadReport:
    """Insert facts with preassigned ids, skipping ids that already exist."""
    with loading(warehouse, "facts") as txn:
        batch = validate_facts(incoming)
        writers = {SONGPLAYS.name: partial(merge.add_given_facts, txn, batch.accepted)}
        return write_validated_source(txn, "facts", batch, writers)


def read_with_merge_action(
    before: Snapshot, after: Snapshot, table: Table
) -> DataFrame:
    """Return a table after a merge, with each row labeled ``kept``, ``inserted`` or ``updated``.

    Only users can be updated, and only the buckets that were rewritten are compared.
    """
    unchanged, written = after.split_against(before, table)
    action = lit("inserted")
    if table is USERS:
        _, replaced = before.split_against(after, table)
        row, old = struct(*table.columns), col("old")
        action = (
            when(old.isNull(), action).when(old != row, "updated").otherwise("kept")
        )
        written = written.join(
            replaced.select("user_id", row.alias("old")), "user_id", "left"
        )
    return unchanged.withColumn("action", lit("kept")).union(
        written.select(*table.columns, action.alias("action"))
    )


def count_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return row totals and insert and update counts between two snapshots for each star schema table."""
    is_inserted = col("action") == "inserted"
    return union_all(
        read_with_merge_action(before, after, table).agg(
            lit(table.name).alias("table_name"),
            count_if(~is_inserted).alias("rows_before"),
            count_if(is_inserted).alias("inserted"),
            count_if(col("action") == "updated").alias("updated"),
            count("*").alias("rows_after"),
        )
        for table in STAR_TABLES
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the parsed catalog and logs into a clone of the warehouse, and count the changes."""
    warehouse = create_shallow_clone(spark, data_dir, *STAR_TABLES)
    before = warehouse.snapshot()
    merge_sources(
        warehouse, table_path(data_dir, SONG_RECORDS), table_path(data_dir, LOG_EVENTS)
    )
    return count_changes(before, warehouse.snapshot())


def _insert_from_catalog(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = create_shallow_clone(spark, data_dir, table)
    before = warehouse.snapshot()
    merge_catalog(warehouse, table_path(data_dir, SONG_RECORDS), (table,))
    return read_with_merge_action(before, warehouse.snapshot(), table)


def insert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new songs into a clone of the songs table, and return the table."""
    return _insert_from_catalog(spark, data_dir, SONGS)


def insert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new artists into a clone of the artists table, and return the table."""
    return _insert_from_catalog(spark, data_dir, ARTISTS)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's users into a clone of the users table, and return the table."""
    warehouse = create_shallow_clone(spark, data_dir, USERS)
    before = warehouse.snapshot()
    with warehouse.transaction() as txn:
        merge.update_users(txn, read_plays(spark, data_dir))
    return read_with_merge_action(before, warehouse.snapshot(), USERS)


def insert_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the log's new play times into a clone of the time table, and return the table."""
    warehouse = create_shallow_clone(spark, data_dir, TIME)
    before = warehouse.snapshot()
    plays = read_plays(spark, data_dir)
    with warehouse.transaction() as txn:
        merge.add_times(txn, plays, list_play_days(plays))
    return read_with_merge_action(before, warehouse.snapshot(), TIME)


def insert_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the submitted facts into a clone of the fact table, and return the table."""
    warehouse = create_shallow_clone(spark, data_dir, SONGPLAYS)
    before = warehouse.snapshot()
    merge_facts(warehouse, read_table(spark, data_dir, SONGPLAY_BATCHES))
    return read_with_merge_action(before, warehouse.snapshot(), SONGPLAYS)


def append_new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log's new plays to a clone of the fact table, and return only the appended facts."""
    warehouse = create_shallow_clone(spark, data_dir, SONGPLAYS, SONGS, ARTISTS)
    before = warehouse.snapshot()
    plays = read_plays(spark, data_dir)
    with warehouse.transaction() as txn:
        merge.add_unseen_plays(txn, plays, list_play_days(plays))
    _, appended = warehouse.snapshot().split_against(before, SONGPLAYS)
    return appended
