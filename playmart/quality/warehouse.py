"""Data quality checks for a loaded warehouse."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from playmart.functions.times import CALENDAR_PARTS
from playmart.operators.keyed import diff_rows, union_all
from playmart.plans import merge
from playmart.plans.screening import validate_facts
from playmart.quality.counting import profile_keys, aggregate_to_rows
from playmart.schema import (
    ARTISTS,
    SONGPLAY_BATCHES,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)
from playmart.scratch import materialize
from playmart.session import run_concurrently
from playmart.sources.tables import read_table
from playmart.star.catalog import read_records
from playmart.star.facts import PLAY_IDENTITY
from playmart.star.play_times import list_play_days
from playmart.star.plays import read_plays
from playmart.warehouse.exports import open_star, create_shallow_clone
from playmart.warehouse.store import Snapshot

log = logging.getLogger(__name__)

# Accepted storage types for each type-checked column.
ACCEPTED_TYPES = {
    SONGPLAYS: {
        "start_time": ("timestamp_ntz", "timestamp"),
        "user_id": ("int", "bigint"),
    },
    USERS: {"user_id": ("int", "bigint")},
    SONGS: {"year": ("int",)},
    ARTISTS: {"latitude": ("double",), "longitude": ("double",)},
}

# (child table, parent table) pairs, linked by the parent's key. Referential integrity is not enforced.
FOREIGN_KEYS = (
    (SONGPLAYS, USERS),
    (SONGPLAYS, SONGS),
    (SONGPLAYS, ARTISTS),
    (SONGPLAYS, TIME),
    (SONGS, ARTISTS),
)


def check_table(table: Table, df: DataFrame) -> DataFrame:
    """Count a table's primary key, not-null and data type violations in a single pass."""
    (key,) = table.key
    stored_types = dict(df.dtypes)

    def build_check(check_name: str, column_name: str, violations: Column) -> Column:
        return struct(
            lit(check_name).alias("check_name"),
            lit(column_name).alias("column_name"),
            count("*").alias("row_count"),
            violations.cast("bigint").alias("violations"),
        )

    checks = [build_check("key", key, count("*") - count_distinct(key))]
    checks += [
        build_check("required", name, count("*") - count(name))
        for name in table.required
        if name != key
    ]
    for name, accepted_types in ACCEPTED_TYPES.get(table, {}).items():
        checks.append(
            build_check("type", name, lit(stored_types.get(name) not in accepted_types))
        )
    return aggregate_to_rows(df, checks).select(
        lit(table.name).alias("table_name"), "*"
    )


def check_star(star: Snapshot) -> DataFrame:
    """Check each table as stored, log a warning for each failed check, and return all results."""
    results = materialize(
        union_all(
            check_table(table, star.read_as_stored(table)) for table in STAR_TABLES
        ),
        "checks",
    )
    for failure in results.filter(col("violations") > 0).collect():
        log.warning(
            "%s.%s fails the %s check with %d violations",
            failure.table_name,
            failure.column_name,
            failure.check_name,
            failure.violations,
        )
    return results


def count_orphans(star: Snapshot) -> DataFrame:
    """Count orphaned rows and distinct orphaned values for each foreign key."""
    return union_all(
        profile_keys(star.read(child), star.read(parent), parent.key[0]).select(
            lit(child.name).alias("table_name"),
            lit(parent.key[0]).alias("column_name"),
            col("rows").alias("rows_checked"),
            "null_rows",
            (col("rows") - col("null_rows") - col("stored_rows")).alias("orphan_rows"),
            (col("keys") - col("stored_keys")).alias("orphan_keys"),
        )
        for child, parent in FOREIGN_KEYS
    )


def count_invalid_date_parts(time_dim: DataFrame) -> DataFrame:
    """For each date part, count the rows where it is null or inconsistent with ``start_time``."""
    checks = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("rows_checked"),
            count_if(col(name).isNull()).alias("null_rows"),
            count_if(col(name) != extract_part("start_time")).alias("wrong_rows"),
        )
        for name, extract_part in CALENDAR_PARTS.items()
    )
    return aggregate_to_rows(time_dim, checks)


def reconcile(plays: DataFrame, songplays: DataFrame) -> DataFrame:
    """Count daily distinct plays in the log and in the fact table, and those missing from each."""
    sources = {"logged": plays, "stored": songplays}
    tagged = union_all(
        df.select(*PLAY_IDENTITY, lit(True).alias(source))
        for source, df in sources.items()
    )
    is_logged = col("logged")
    is_stored = col("stored")
    return (
        tagged.groupBy(*PLAY_IDENTITY)
        .agg(*((count(source) > 0).alias(source) for source in sources))
        .groupBy(col("start_time").cast("date").alias("day"))
        .agg(
            count_if(is_logged).alias("logged_plays"),
            count_if(is_stored).alias("stored_plays"),
            count_if(is_logged & ~is_stored).alias("not_stored"),
            count_if(is_stored & ~is_logged).alias("not_logged"),
        )
    )


def compare_replay(
    table: Table, baseline: Snapshot, loaded: Snapshot, replayed: Snapshot
) -> DataFrame:
    """Count a table's rows in each snapshot, and the rows that differ between the first load and the replay.

    Data files are immutable, so files shared by both snapshots are excluded from the diff.
    """
    (_, loaded_only), (_, replayed_only) = loaded.split_against(
        replayed, table
    ), replayed.split_against(loaded, table)
    diff = diff_rows(loaded_only, replayed_only)
    snapshots = {"rows_before": baseline, "rows_once": loaded, "rows_twice": replayed}
    return diff.agg(count("*").alias("differing_rows")).select(
        lit(table.name).alias("table_name"),
        *(
            snapshot.read(table).agg(count("*")).scalar().alias(name)
            for name, snapshot in snapshots.items()
        ),
        "differing_rows",
    )


def check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the primary keys, required columns and data types of the warehouse tables."""
    return check_star(open_star(spark, data_dir))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact and song rows whose foreign keys reference a missing row."""
    return count_orphans(open_star(spark, data_dir))


def time_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored date parts against their timestamps. All reports by hour or weekday depend on them."""
    return count_invalid_date_parts(open_star(spark, data_dir).read(TIME))


def reconcile_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table against logged plays for each day covered by the log."""
    plays = read_plays(spark, data_dir)
    return reconcile(
        plays, open_star(spark, data_dir).read(SONGPLAYS, list_play_days(plays))
    )


def replay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the four table merges are idempotent by applying them twice to a shallow clone."""
    tables = (SONGS, ARTISTS, USERS, SONGPLAYS)
    warehouse = create_shallow_clone(spark, data_dir, *tables)
    records = read_records(spark, data_dir)
    plays = read_plays(spark, data_dir)
    facts = validate_facts(read_table(spark, data_dir, SONGPLAY_BATCHES)).accepted

    def apply_merges() -> Snapshot:
        with warehouse.transaction() as txn:
            merges = {
                SONGS.name: partial(merge.add_catalog_rows, txn, SONGS, records),
                ARTISTS.name: partial(merge.add_catalog_rows, txn, ARTISTS, records),
                USERS.name: partial(merge.update_users, txn, plays),
                SONGPLAYS.name: partial(merge.add_given_facts, txn, facts),
            }
            run_concurrently(spark, merges)
        return warehouse.snapshot()

    baseline = warehouse.snapshot()
    loaded = apply_merges()
    replayed = apply_merges()
    return union_all(
        compare_replay(table, baseline, loaded, replayed) for table in tables
    )
