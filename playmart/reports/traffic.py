"""Traffic reports: play counts by calendar grain and peak concurrency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_last,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from playmart.functions.events import has_valid_time, is_play
from playmart.functions.times import (
    CALENDAR_PARTS,
    DAY,
    HOUR,
    SECOND,
    floor_to,
    utc_time,
)
from playmart.operators.joins import skew_join
from playmart.schema import LOG_EVENTS, SONGPLAYS, TIME
from playmart.sources.tables import read_table
from playmart.warehouse.exports import open_star

MAX_PLAY_SECONDS = DAY // SECOND


def count_plays_by(
    songplays_df: DataFrame, time_df: DataFrame, grain: str
) -> DataFrame:
    """Count plays by one calendar grain of the time dimension, in descending order of plays.

    The time dimension grows with the fact table, so the join requires a shuffle. Pre-aggregating by
    ``start_time`` reuses that shuffle and leaves one row per join key on each side.
    """
    if grain not in CALENDAR_PARTS:
        raise ValueError(f"grain must be one of {', '.join(CALENDAR_PARTS)}")
    return (
        songplays_df.groupBy("start_time")
        .count()
        .join(time_df, "start_time")
        .groupBy(grain)
        .agg(F.sum("count").alias("plays"))
        .orderBy(desc("plays"), asc_nulls_last(grain))
    )


def calendar_breakdown(songplays_df: DataFrame, time_df: DataFrame) -> DataFrame:
    """Count plays and distinct listeners for all six calendar grains using a single join."""
    grains = (
        struct(lit(name).alias("grain"), col(name).alias("value"))
        for name in CALENDAR_PARTS
    )
    return (
        skew_join(
            songplays_df.select("songplay_id", "start_time", "user_id"),
            time_df,
            TIME.key,
        )
        .select("user_id", inline(array(*grains)))
        .groupBy("grain", "value")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
        .withColumn(
            "share", col("plays") / F.sum("plays").over(Window.partitionBy("grain"))
        )
    )


def _concurrency_deltas(events_df: DataFrame) -> DataFrame:
    """Return the net change in concurrent plays (``step``) and the number of ``starts`` per millisecond (``at``).

    Each play emits +1 at its start and at every hour boundary it reaches, and -1 at its end.
    Each hour's running total therefore starts from zero and is independent of earlier hours.
    """
    length = col("length")
    start = col("ts")
    end = col("end")

    def build_delta(timestamp: Column, step: int) -> Column:
        return struct(timestamp.alias("at"), lit(step).alias("step"))

    hours = sequence(
        floor_to(start, HOUR), floor_to(end, HOUR), lit(HOUR).cast("bigint")
    )
    deltas = array_append(
        transform(hours, lambda h: build_delta(greatest(h, start), 1)),
        build_delta(end, -1),
    )
    return (
        events_df.filter(
            is_play() & has_valid_time() & (length > 0) & (length <= MAX_PLAY_SECONDS)
        )
        .select(start, (start + ceil(length) * SECOND).alias("end"))
        .select(start, inline(deltas))
        .groupBy("at")
        .agg(F.sum("step").alias("step"), count_if(col("at") == start).alias("starts"))
    )


def hourly_peak_concurrency(events_df: DataFrame) -> DataFrame:
    """Return each hour's peak concurrency, measured at play start times, and when it first occurs.

    Running totals and local peaks are computed per 10-second bucket, so even the busiest hour is
    distributed across 360 groups.
    """
    timestamp, starts = col("at"), col("starts")
    # The max of this struct has the highest concurrency, with ties broken by the earliest timestamp.
    peak_candidate = struct("running", (-timestamp).alias("earliness"))
    buckets_df = (
        _concurrency_deltas(events_df)
        .withColumn("slice", floor_to(timestamp, 10 * SECOND))
        .withColumn(
            "running",
            F.sum("step").over(Window.partitionBy("slice").orderBy(timestamp)),
        )
        .groupBy("slice")
        .agg(
            F.sum("step").alias("step"),
            F.sum(starts).alias("starts"),
            F.max(when(starts > 0, peak_candidate)).alias("best"),
        )
        .withColumn("hour", floor_to(col("slice"), HOUR))
    )
    bucket_offset = F.sum("step").over(
        Window.partitionBy("hour").orderBy("slice")
    ) - col("step")
    return (
        buckets_df.withColumns(
            {
                "running": bucket_offset + col("best.running"),
                "at": -col("best.earliness"),
            }
        )
        .filter(starts > 0)
        .groupBy("hour")
        .agg(F.sum(starts).alias("starts"), F.max(peak_candidate).alias("best"))
        .select(
            utc_time(col("hour")).alias("hour_start"),
            starts,
            col("best.running").alias("peak"),
            utc_time(-col("best.earliness")).alias("peak_at"),
        )
    )


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report play counts by weekday (Monday = 0), busiest first."""
    star = open_star(spark, data_dir)
    return count_plays_by(star.read(SONGPLAYS), star.read(TIME), "weekday")


def busiest_hours(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Report the UTC hours of the day with the most plays."""
    star = open_star(spark, data_dir)
    return count_plays_by(star.read(SONGPLAYS), star.read(TIME), "hour").limit(limit)


def plays_by_calendar_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays and listeners by hour, day, week, month, year and weekday."""
    star = open_star(spark, data_dir)
    return calendar_breakdown(star.read(SONGPLAYS), star.read(TIME))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent plays per hour, for capacity planning."""
    return hourly_peak_concurrency(read_table(spark, data_dir, LOG_EVENTS))
