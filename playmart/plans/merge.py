"""Insert and upsert rules for merging incoming rows into warehouse tables.

Each function writes one table inside the caller's transaction and returns the number of rows written.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.operators.joins import narrowed_to
from playmart.operators.keyed import first_per_key, exclude_keys
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table
from playmart.star.catalog import get_first_dimension_rows
from playmart.star.facts import REPEATED_TEXTS, Matcher, build_facts, match_loosely
from playmart.star.play_times import build_time_dimension
from playmart.star.users import merge_users, build_user_updates
from playmart.warehouse.store import Transaction


def insert_if_absent(
    change: Transaction,
    table: Table,
    incoming: DataFrame,
    days: Collection[str] | None = None,
) -> int:
    """Append the rows whose key is not yet in the table. ``incoming`` must have one row per key.

    Existing rows are not rewritten; only their keys are read, and only for ``days`` if given.
    """
    existing = narrowed_to(change.read(table, days), incoming, table.key)
    return change.append(
        table, exclude_keys(incoming, existing, table.key), distinct_keys=True
    ).rows


def add_catalog_rows(change: Transaction, table: Table, records: DataFrame) -> int:
    """Insert new songs or artists from complete records, keeping the first record per id."""
    return insert_if_absent(change, table, get_first_dimension_rows(records, table))


def add_times(change: Transaction, plays: DataFrame, days: Collection[str]) -> int:
    """Insert new play times into the time dimension. ``days`` are the days covered by ``plays``."""
    return insert_if_absent(change, TIME, build_time_dimension(plays), days)


def add_given_facts(change: Transaction, offered: DataFrame) -> int:
    """Insert facts with preassigned ids, skipping existing ids and keeping the first submitted row per id."""
    return insert_if_absent(
        change, SONGPLAYS, first_per_key(offered, SONGPLAYS.key, ["entry_no"])
    )


def add_unseen_plays(
    change: Transaction,
    plays: DataFrame,
    days: Collection[str],
    match: Matcher = match_loosely,
) -> int:
    """Insert facts for plays not yet loaded, using the next available ids. ``days`` are the days covered by ``plays``."""
    existing = narrowed_to(change.read(SONGPLAYS, days), plays, ["start_time"])
    facts = build_facts(
        plays,
        change.read(SONGS),
        change.read(ARTISTS),
        change.last_id(SONGPLAYS),
        match,
        existing,
    )
    return change.append(
        SONGPLAYS, facts, distinct_keys=True, repetitive=REPEATED_TEXTS
    ).rows


def update_users(change: Transaction, plays: DataFrame) -> int:
    """Insert new users and update existing ones to their latest tier. Unchanged users are not written."""
    merged = merge_users(
        narrowed_to(change.read(USERS, lineage=True), plays, USERS.key),
        build_user_updates(plays),
    )
    return change.upsert(
        USERS, merged.filter(col("action") != "kept"), distinct_keys=True
    ).rows
