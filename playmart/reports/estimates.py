"""Approximate reports using fixed-size sketches with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from playmart.functions.events import is_play
from playmart.functions.nulls import all_present
from playmart.functions.times import SECOND, utc_day, week_start
from playmart.reports.sessions import session_events
from playmart.schema import LOG_EVENTS
from playmart.scratch import scratch_path, write_table
from playmart.session import shuffle_partitions
from playmart.sources.tables import read_table
from playmart.star.plays import read_plays

# A theta sketch keeps the 2^14 smallest hashes in at most 128 KB. It is exact up to that cardinality, has
# a standard error under 1% above it, and is unaffected by row order or duplicates.
SKETCH_BITS = 14

# At this capacity, the frequent-items sketch has a count error below 0.035% of total plays.
MAX_TRACKED_SONGS = 10_000

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def artist_reach(plays: DataFrame) -> DataFrame:
    """Count each artist's plays, and estimate their distinct listeners and songs."""
    # Hash the titles first because theta sketches ignore empty strings.
    title_hash = when(all_present("song"), xxhash64("song"))
    return (
        plays.filter(all_present("artist"))
        .groupBy("artist")
        .agg(
            count("*").alias("plays"),
            theta_sketch_estimate(theta_sketch_agg("user_id", SKETCH_BITS)).alias(
                "listeners"
            ),
            theta_sketch_estimate(theta_sketch_agg(title_hash, SKETCH_BITS)).alias(
                "songs"
            ),
        )
    )


def daily_audience_sketches(plays: DataFrame) -> DataFrame:
    """Compute the play count and a theta sketch of listeners for each day and tier."""
    return (
        plays.filter(all_present("level"))
        .groupBy(utc_day(col("ts")).alias("day"), "level")
        .agg(
            count("*").alias("plays"),
            theta_sketch_agg("user_id", SKETCH_BITS).alias("listeners"),
        )
    )


def rolling_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate 7-day and 28-day distinct listeners using only the daily sketches.

    Multiple sketches for a day are merged, so sketches from later batches can be appended.
    """
    day_window = Window.partitionBy("level").orderBy(unix_date("day"))
    sketch_union = theta_union_agg("listeners", SKETCH_BITS)
    estimates = (
        theta_sketch_estimate(
            sketch_union.over(day_window.rangeBetween(1 - days, 0))
        ).alias(f"listeners_{days}d")
        for days in (7, 28)
    )
    return (
        sketches.groupBy("day", "level")
        .agg(F.sum("plays").alias("plays"), sketch_union.alias("listeners"))
        .select("day", "level", "plays", *estimates)
    )


def session_duration_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session duration in seconds, by session start week."""
    sessions = (
        session_events(events)
        .groupBy("session_id")
        .agg(
            week_start(utc_day(F.min("ts"))).alias("week_start"),
            ((F.max("ts") - F.min("ts")) / SECOND).alias("seconds"),
        )
    )
    weekly_stats = sessions.groupBy("week_start").agg(
        count("*").alias("sessions"),
        percentile_approx("seconds", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return weekly_stats.select("week_start", "sessions", *quantile_columns)


def estimate_frequent_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate play counts for songs with at least ``min_share`` of all plays, in a single pass.

    Each task shuffles one frequent-items sketch instead of its long tail of songs, and the sketches are
    merged in two stages. Counts are never underestimated, so there are no false negatives.
    """
    if min_share * MAX_TRACKED_SONGS < 7:
        raise ValueError("min_share is too small to tell from the sketch's error")
    sketches = (
        events.filter(is_play() & all_present("artist", "song"))
        .select(
            (spark_partition_id() % shuffle_partitions(events.sparkSession)).alias(
                "merger"
            ),
            to_json(array("artist", "song")).alias("item"),
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(item, {MAX_TRACKED_SONGS})").alias("sketch"),
            count("*").alias("plays"),
        )
    )
    # Group by a constant so that empty partitions do not emit untyped sketches, which cannot be merged.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_SONGS})").alias("sketch"),
        F.sum("plays").alias("all_plays"),
    )
    artist_song = from_json("item", "array<string>")
    return (
        merged.select(
            "all_plays",
            inline(expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_SONGS})")),
        )
        .filter(col("count") / col("all_plays") >= min_share)
        .select(
            artist_song[0].alias("artist"),
            artist_song[1].alias("song"),
            col("count").alias("plays"),
        )
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every artist's distinct listeners and songs over the whole log."""
    return artist_reach(read_plays(spark, data_dir))


def approx_rolling_listeners(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Write listener sketches per day and tier, and estimate rolling listeners from that table."""
    sketches = daily_audience_sketches(read_plays(spark, data_dir))
    return rolling_listeners(
        write_table(sketches, sketch_path or scratch_path(spark, "sketches"))
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly session duration quantiles."""
    return session_duration_quantiles(read_table(spark, data_dir, LOG_EVENTS))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most played songs (heavy hitters) in the log, including songs missing from the catalog."""
    return estimate_frequent_songs(read_table(spark, data_dir, LOG_EVENTS))
