"""Catalog match quality metrics for plays, and suggestions for improving match rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    lower,
    trim,
    when,
)

from playmart.functions.events import is_play
from playmart.functions.nulls import all_present
from playmart.functions.times import utc_day
from playmart.operators.graph import connected_components
from playmart.operators.joins import skew_join
from playmart.operators.keyed import first_per_key, union_all
from playmart.operators.ordered import with_running_total
from playmart.operators.similarity import edit_distance_join
from playmart.schema import ARTISTS, LOG_EVENTS, SONG_RECORDS, SONGPLAYS, SONGS
from playmart.scratch import materialize
from playmart.sources.tables import read_table
from playmart.star.catalog import with_artist_name
from playmart.star.plays import read_plays
from playmart.warehouse.exports import open_star

# Maps catalog column names to their equivalents in the event log.
_CATALOG_TO_LOG_COLUMNS = {
    "title": "song",
    "artist_name": "artist",
    "name": "artist",
    "duration": "length",
}


def _count_duration_matches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """For each played (title, length), count the catalog songs with that title and at least that duration.

    Uses a running total over the union of plays and songs, ordered by descending length, so a title
    shared by thousands of songs needs a sort rather than a Cartesian product.
    """
    combined = union_all(
        [
            plays.filter(all_present("song", "length")).select("song", "length"),
            songs.withColumnsRenamed(_CATALOG_TO_LOG_COLUMNS).select(
                "song", "length", "song_id"
            ),
        ]
    )
    length_counts = combined.groupBy("song", "length").agg(
        count("song_id").alias("this_long")
    )
    running_totals = with_running_total(
        length_counts, ["song"], [desc("length")], col("this_long"), "songs"
    )
    return running_totals.filter(col("songs") > 0).drop("this_long")


def daily_match_rates(
    plays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count daily plays that match a song, an artist, both or neither, and the resulting fact rows.

    Fact row counts are derived from the match counts, without building the fact table.
    """
    play_counts = plays.groupBy(
        utc_day(col("ts")).alias("day"), "song", "artist", "length"
    ).count()
    play_counts = enriched = materialize(play_counts, "demand")
    catalog = with_artist_name(songs, artists).withColumnsRenamed(
        _CATALOG_TO_LOG_COLUMNS
    )
    lookups = (
        _count_duration_matches(play_counts, songs),
        artists.groupBy(col("name").alias("artist")).agg(count("*").alias("artists")),
        catalog.groupBy("song", "artist", "length").agg(
            count("*").alias("exact_songs")
        ),
    )
    for lookup in lookups:
        enriched = skew_join(
            enriched, lookup, lookup.columns[:-1], "left", counted_on=play_counts
        )

    def count_plays_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    has_song = all_present("songs")
    has_artist = all_present("artists")
    return enriched.groupBy("day").agg(
        F.sum("count").alias("plays"),
        count_plays_if(has_song & has_artist).alias("both_ids"),
        count_plays_if(has_song & ~has_artist).alias("song_only"),
        count_plays_if(~has_song & has_artist).alias("artist_only"),
        count_plays_if(~has_song & ~has_artist).alias("neither"),
        count_plays_if(all_present("exact_songs")).alias("exact"),
        F.sum(
            col("count") * coalesce("songs", lit(1)) * coalesce("artists", lit(1))
        ).alias("facts"),
    )


def _distinct_artist_song_pairs(catalog: DataFrame) -> DataFrame:
    return (
        catalog.withColumnsRenamed(_CATALOG_TO_LOG_COLUMNS)
        .select("artist", "song")
        .distinct()
    )


def find_unmatched_songs(
    plays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """List played (artist, title) pairs missing from the catalog, flagging whether each value matches on its own."""
    unmatched = (
        plays.filter(all_present("artist", "song"))
        .groupBy("artist", "song")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
        .join(
            _distinct_artist_song_pairs(with_artist_name(songs, artists)),
            ["artist", "song"],
            "left_anti",
        )
    )
    unmatched = flagged = materialize(unmatched, "missing")
    for table, key, flag in (
        (artists, "artist", "artist_known"),
        (songs, "song", "title_known"),
    ):
        lookup = (
            table.withColumnsRenamed(_CATALOG_TO_LOG_COLUMNS)
            .select(key, lit(True).alias(flag))
            .distinct()
        )
        flagged = skew_join(
            flagged, lookup, [key], "left", counted_on=unmatched
        ).fillna({flag: False})
    return flagged


def count_artist_mismatches(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count fact rows whose artist differs from the song's catalog artist, by song and mismatched artist."""
    pair_counts = (
        songplays.filter(all_present("song_id", "artist_id"))
        .groupBy("song_id", col("artist_id").alias("fact_artist_id"))
        .agg(count("*").alias("facts"), F.max("start_time").alias("last_seen"))
    )
    song_artists = songs.select(
        "song_id", "title", col("artist_id").alias("song_artist_id")
    )
    is_mismatch = col("fact_artist_id") != col("song_artist_id")
    return skew_join(
        pair_counts, song_artists, SONGS.key, where=is_mismatch, counted_on=songplays
    ).select(
        "song_id", "title", "song_artist_id", "fact_artist_id", "facts", "last_seen"
    )


def _normalise_name(column_name: str) -> Column:
    return lower(trim(column_name))


def suggest_song_matches(
    events: DataFrame, songs: DataFrame, artists: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each unmatched (artist, title) pair, suggest that artist's closest title by edit distance.

    Matching ignores case and leading or trailing spaces. Ties are broken by the lowest ``song_id``.
    """
    catalog = materialize(
        with_artist_name(songs.select("song_id", "artist_id", "title"), artists),
        "catalog",
    )
    unmatched = (
        events.filter(is_play() & all_present("artist", "song"))
        .groupBy("artist", "song")
        .agg(count("*").alias("plays"))
        .join(_distinct_artist_song_pairs(catalog), ["artist", "song"], "left_anti")
        .withColumns(
            {"by": _normalise_name("artist"), "asked": _normalise_name("song")}
        )
    )
    unmatched = materialize(unmatched, "unknown")
    normalised_catalog = catalog.withColumns(
        {"by": _normalise_name("artist_name"), "known": _normalise_name("title")}
    )
    candidates = edit_distance_join(
        unmatched.select("by", "asked").distinct(),
        first_per_key(
            normalised_catalog.drop("artist_name"), ["by", "known"], ["song_id"]
        ),
        ["by"],
        ("asked", "known"),
        max_edits,
    )
    best_matches = first_per_key(
        candidates.drop("known"), ["by", "asked"], ["distance", "song_id"]
    )
    return unmatched.join(best_matches, ["by", "asked"]).select(
        "artist", "song", "song_id", "artist_id", "title", "distance", "plays"
    )


def group_artists_by_shared_name(records: DataFrame, artists: DataFrame) -> DataFrame:
    """Find connected components of artist ids linked by shared names. The lowest id becomes the ``group_id``."""
    names = records.select("artist_id", col("artist_name").alias("name")).union(
        artists.select("artist_id", "name")
    )
    names = materialize(names.filter(all_present("artist_id")).distinct(), "names")

    # Linking each id to the lowest id with the same name gives the same components as linking all pairs.
    named_artists = names.filter(col("name") != "").withColumnRenamed("artist_id", "a")
    edges = skew_join(
        named_artists,
        named_artists.groupBy("name").agg(F.min("a").alias("b")),
        ["name"],
    )
    members = connected_components(
        names.select(col("artist_id").alias("node")).distinct(), edges
    )
    members = materialize(members, "groups")
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(members, groups, ["component"]).select(
        col("node").alias("artist_id"), "group_id", "group_size"
    )


def match_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily catalog match counts and the join fan-out caused by loose matching."""
    star = open_star(spark, data_dir)
    return daily_match_rates(
        read_plays(spark, data_dir), star.read(SONGS), star.read(ARTISTS)
    )


def missing_catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played songs that are missing from the catalog, with play and listener counts."""
    star = open_star(spark, data_dir)
    return find_unmatched_songs(
        read_plays(spark, data_dir), star.read(SONGS), star.read(ARTISTS)
    )


def fact_artist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report songs that loose matching paired with the wrong artist in the fact table."""
    star = open_star(spark, data_dir)
    return count_artist_mismatches(star.read(SONGPLAYS), star.read(SONGS))


def fuzzy_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog matches for played titles that differ only by case, padding or a minor typo."""
    star = open_star(spark, data_dir)
    return suggest_song_matches(
        read_table(spark, data_dir, LOG_EVENTS), star.read(SONGS), star.read(ARTISTS)
    )


def artist_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the source and warehouse artist ids that are ambiguous when matching by name."""
    return group_artists_by_shared_name(
        read_table(spark, data_dir, SONG_RECORDS),
        open_star(spark, data_dir).read(ARTISTS),
    )
