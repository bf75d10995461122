"""Reloads, backfills and diffs that fix or report the stale data left by insert-only loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from playmart.functions.events import is_play
from playmart.functions.times import DAY, midnight_millis
from playmart.operators.joins import skew_join
from playmart.operators.keyed import exclude_keys
from playmart.operators.marks import KeyBitmap
from playmart.operators.ordered import with_sequential_id
from playmart.plans import merge
from playmart.plans.incremental import merge_catalog
from playmart.plans.reporting import loading
from playmart.schema import (
    SOURCE_POSITION_FIELDS,
    ARTISTS,
    LOG_EVENTS,
    SONG_RECORDS,
    SONGPLAYS,
    SONGS,
    Table,
)
from playmart.scratch import materialize
from playmart.sources.tables import read_table, table_path
from playmart.star.catalog import get_first_dimension_rows, read_records
from playmart.star.facts import REPEATED_TEXTS, Matcher, build_facts, match_loosely
from playmart.star.plays import read_plays
from playmart.warehouse.exports import open_star, create_shallow_clone
from playmart.warehouse.store import Warehouse

DEFAULT_RELOAD_DAY = date(2024, 12, 30)

# Maps each fact written by the latest backfill to the id of the original fact it was derived from.
REPAIRS = Table(
    "fact_repairs",
    {"songplay_id": "bigint", "loaded_id": "bigint"},
    key=("songplay_id",),
)


def reload_day(
    warehouse: Warehouse, plays: DataFrame, day: date, match: Matcher = match_loosely
) -> int:
    """Atomically overwrite one UTC day's facts with facts built from ``plays``. Returns the number written.

    Other day partitions are not rewritten and ids are never reused. New play times are also inserted.
    """
    start_ms = midnight_millis(day)
    days = [day.isoformat()]
    plays = plays.filter(col("ts").between(start_ms, start_ms + DAY - 1))
    with loading(warehouse, f"facts of {day}") as txn:
        facts = build_facts(
            plays, txn.read(SONGS), txn.read(ARTISTS), txn.last_id(SONGPLAYS), match
        )
        merge.add_times(txn, plays, days)
        txn.drop_sections(SONGPLAYS, days)
        return txn.append(
            SONGPLAYS, facts, distinct_keys=True, repetitive=REPEATED_TEXTS
        ).rows


def _rematch_facts(
    facts: DataFrame, plays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return one row per catalog match that fills a fact's null song or artist id.

    Matching carries only the fact id and lookup columns. The other columns are joined back for matched facts only.
    """
    lookup_cols = {"song_id": "song", "artist_id": "artist"}
    incomplete = facts.filter(col("song_id").isNull() | col("artist_id").isNull())
    null_flags = incomplete.select(
        "songplay_id",
        *SOURCE_POSITION_FIELDS,
        *(isnull(id_col).alias(f"lacks_{id_col}") for id_col in lookup_cols),
    )
    source_plays = KeyBitmap(null_flags, list(SOURCE_POSITION_FIELDS)).narrow(
        plays.select(*SOURCE_POSITION_FIELDS, *lookup_cols.values(), "length")
    )
    # Repartition by source position so that deduplication and the join share one shuffle.
    unmatched = null_flags.join(
        source_plays.repartition(*SOURCE_POSITION_FIELDS).distinct(),
        list(SOURCE_POSITION_FIELDS),
    ).select(
        "songplay_id",
        "length",
        *(
            when(col(f"lacks_{id_col}"), col(text_col)).alias(text_col)
            for id_col, text_col in lookup_cols.items()
        ),
    )
    unmatched = materialize(unmatched, "unmatched")
    matches = match_loosely(unmatched, songs, artists, unmatched).filter(
        coalesce(*lookup_cols).isNotNull()
    )
    matches = matches.select(
        "songplay_id", *(col(id_col).alias(f"found_{id_col}") for id_col in lookup_cols)
    )
    matches = materialize(matches, "found")
    matched_facts = (
        KeyBitmap(matches, SONGPLAYS.key)
        .narrow(incomplete)
        .join(matches, "songplay_id")
    )
    return matched_facts.withColumns(
        {id_col: coalesce(id_col, f"found_{id_col}") for id_col in lookup_cols}
    ).select(*facts.columns)


def backfill_facts(warehouse: Warehouse, plays: DataFrame) -> int:
    """Atomically backfill null song and artist ids from the current catalog. Returns the number of facts written.

    Facts do not store titles, so ``plays`` must be the plays they were loaded from. A fact with several matches
    fans out: one row keeps its id and the others get new ones. Only affected day partitions are rewritten.
    """
    with loading(warehouse, "backfill") as txn:
        rematched = _rematch_facts(
            txn.read(SONGPLAYS, lineage=True), plays, txn.read(SONGS), txn.read(ARTISTS)
        )
        keeps_id = (
            row_number().over(
                Window.partitionBy("songplay_id").orderBy("song_id", "artist_id")
            )
            == 1
        )
        rematched = materialize(
            rematched.withColumns(
                {"loaded_id": col("songplay_id"), "keeps_id": keeps_id}
            ),
            "repairs",
        )
        new_facts = rematched.filter(~col("keeps_id")).drop("songplay_id")
        new_facts = with_sequential_id(new_facts, "songplay_id", txn.last_id(SONGPLAYS))
        repaired = rematched.filter("keeps_id").unionByName(new_facts)
        txn.replace(REPAIRS, repaired, distinct_keys=True)
        return txn.upsert(SONGPLAYS, repaired, distinct_keys=True).rows


def find_newly_matched_plays(
    events: DataFrame, existing_songs: DataFrame, records: DataFrame
) -> DataFrame:
    """Join plays that match no existing song to the incoming songs that they do match.

    A play is unmatched if it is longer than the longest existing song with its title. That duration is joined
    to the small catalog side, so the log is joined only once.
    """
    new_songs = exclude_keys(
        get_first_dimension_rows(records, SONGS), existing_songs, SONGS.key
    )
    max_durations = existing_songs.groupBy("title").agg(
        F.max("duration").alias("longest_stored")
    )
    candidates = skew_join(
        new_songs.select("song_id", "title", "duration"),
        max_durations,
        ["title"],
        "left",
    )
    is_unmatched = col("longest_stored").isNull() | (
        col("length") > col("longest_stored")
    )
    plays = events.filter(is_play()).select(
        *SOURCE_POSITION_FIELDS, col("song").alias("title"), "length"
    )
    is_long_enough = col("duration") >= col("length")
    matched = skew_join(
        plays, candidates, ["title"], where=is_unmatched & is_long_enough, fans_out=True
    )
    return matched.select(*SOURCE_POSITION_FIELDS, "song_id", "title")


def compare_songs(records: DataFrame, existing_songs: DataFrame) -> DataFrame:
    """Classify each song as new, absent, changed or same using its last incoming record, and list changed columns."""
    compare_cols = [name for name in SONGS.columns if name not in SONGS.key]
    old, new = col("old"), col("new")
    incoming = records.groupBy("song_id").agg(
        max_by(struct(*compare_cols), "file_path").alias("new"),
        count("*").alias("records"),
    )
    joined = incoming.join(
        existing_songs.select("song_id", struct(*compare_cols).alias("old")),
        "song_id",
        "full",
    )
    changed_cols = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in compare_cols)
    )
    status = (
        when(old.isNull(), "new")
        .when(new.isNull(), "absent")
        .when(changed_cols != "", "changed")
        .otherwise("same")
    )
    return joined.select(
        "song_id",
        status.alias("status"),
        when(status == "changed", changed_cols).alias("changed_columns"),
        coalesce("records", lit(0)).alias("records"),
    )


def replace_day_facts(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_RELOAD_DAY
) -> DataFrame:
    """Reload one day in a clone of the fact table, and return all rows labeled ``kept`` or ``reloaded``."""
    warehouse = create_shallow_clone(spark, data_dir, SONGPLAYS, SONGS, ARTISTS)
    reload_day(warehouse, read_plays(spark, data_dir), day)
    action = when(expr(SONGPLAYS.day) == day, "reloaded").otherwise("kept")
    return warehouse.snapshot().read(SONGPLAYS).withColumn("action", action)


def repair_unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the plays that matched no song at load time but match one in the new catalog batch."""
    events = read_table(spark, data_dir, LOG_EVENTS)
    existing_songs = open_star(spark, data_dir).read(SONGS)
    return find_newly_matched_plays(
        events, existing_songs, read_records(spark, data_dir)
    )


def backfill_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log against the existing catalog, merge the late-arriving catalog batch, and backfill missing ids."""
    warehouse = create_shallow_clone(spark, data_dir, SONGS, ARTISTS)
    plays = read_plays(spark, data_dir)
    with warehouse.transaction() as txn:
        facts = build_facts(plays, txn.read(SONGS), txn.read(ARTISTS))
        txn.append(SONGPLAYS, facts, distinct_keys=True, repetitive=REPEATED_TEXTS)
        is_new_fact = col("songplay_id") > txn.last_id(SONGPLAYS)
    merge_catalog(warehouse, table_path(data_dir, SONG_RECORDS))
    backfill_facts(warehouse, plays)
    snapshot = warehouse.snapshot()
    facts = snapshot.read(SONGPLAYS, lineage=True)
    repairs = snapshot.read(REPAIRS)
    original_facts = facts.filter(~is_new_fact).withColumn(
        "loaded_id", col("songplay_id")
    )
    with_loaded_id = original_facts.unionByName(
        facts.filter(is_new_fact).join(repairs.filter(is_new_fact), "songplay_id")
    )
    return (
        KeyBitmap(repairs, REPAIRS.key)
        .flag(with_loaded_id, "repaired")
        .select(
            "songplay_id",
            "loaded_id",
            *SOURCE_POSITION_FIELDS,
            "song_id",
            "artist_id",
            when(col("repaired"), "repaired").otherwise("kept").alias("action"),
        )
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes in a catalog batch that an insert-only load would silently ignore."""
    return compare_songs(
        read_records(spark, data_dir), open_star(spark, data_dir).read(SONGS)
    )
