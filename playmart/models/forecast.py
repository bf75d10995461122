"""Forecast a week of hourly traffic by multiplying expected daily plays by each hour's share of the day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    log1p,
    percentile,
    pmod,
    try_divide,
    when,
)

from playmart.functions.events import has_valid_time, is_play
from playmart.functions.times import HOUR, midnight_millis, utc_time
from playmart.schema import LOG_EVENTS
from playmart.scratch import materialize
from playmart.sources.tables import read_table

DEFAULT_WEEK = date(2025, 3, 3)
HOURS_PER_WEEK = 7 * 24

# Half-life of the exponential decay applied to each historical day's weight.
HALF_LIFE_DAYS = 42

# A day's weight is halved at this factor above or below its weekday's median, and drops steeply beyond it.
OUTLIER_RATIO = 1.6

# Regularization term, in days squared, that shrinks the trend towards zero when history is only a few weeks long.
TREND_DAMPING = 350.0

# Each weekday's hourly profile is smoothed towards the pooled profile of all days, with this prior weight in plays.
POOLED_PLAYS = 10_000


def _weighted_sum(value: Column) -> Column:
    return F.sum(col("weight") * value)


def _forecast_daily_levels(history: DataFrame) -> DataFrame:
    """Forecast each day's plays as its weekday's weighted mean, adjusted by a trend shared across weekdays."""
    day, plays = col("day"), col("plays")
    daily_plays = history.groupBy("day", "weekday", "weight").agg(
        F.sum(plays).alias("plays")
    )

    def weighted_mean(value: Column) -> Column:
        return _weighted_sum(value) / F.sum("weight")

    weekday_stats = daily_plays.groupBy("weekday").agg(
        weighted_mean(day).alias("mean_day"),
        weighted_mean(plays).alias("mean_plays"),
        (_weighted_sum(day * plays) - weighted_mean(day) * _weighted_sum(plays)).alias(
            "covariation"
        ),
        (_weighted_sum(day * day) - weighted_mean(day) * _weighted_sum(day)).alias(
            "variation"
        ),
    )
    # Use a relative trend so that a decline on high-traffic weekdays cannot push a low-traffic one to zero.
    mean_plays = col("mean_plays")
    trend = weekday_stats.agg(
        F.sum(col("covariation") / mean_plays) / (F.sum("variation") + TREND_DAMPING)
    ).scalar()
    level = mean_plays * (1 + trend * (col("weekday") - col("mean_day")))
    return weekday_stats.select("weekday", level.alias("level"))


def _day_weights(history: DataFrame) -> DataFrame:
    """Weight historical days by recency and downweight outliers such as spikes, outages and isolated plays.

    The weekday median weights each day by its log play count, so that neither many near-empty days nor a
    single very large day can dominate it.
    """
    plays = col("plays")
    recency = F.pow(2, col("day") / HALF_LIFE_DAYS)
    daily_plays = history.groupBy("day", "weekday").agg(F.sum(plays).alias("plays"))
    frequency = ceil(1000 * recency * log1p(plays))
    median = percentile(plays, 0.5, frequency).over(Window.partitionBy("weekday"))
    return daily_plays.select(
        "day",
        (recency / (1 + F.pow(log(OUTLIER_RATIO, plays / median), 4))).alias("weight"),
    )


def _hourly_plays(events: DataFrame, start_ms: int) -> DataFrame:
    """Count plays per hour. Hours, days and weekdays are relative to ``start_ms``, so past offsets are negative.

    The week from ``start_ms`` is padded with zero counts so that every hour of the week is present.
    """
    counts = (
        events.filter(is_play() & has_valid_time())
        .groupBy(floor((col("ts") - start_ms) / HOUR).alias("offset"))
        .agg(count("*").alias("plays"))
    )
    empty_week = events.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        "id", lit(0)
    )
    day = floor(col("offset") / 24)
    calendar_columns = {
        "day": day,
        "weekday": pmod(day, lit(7)),
        "hour": pmod("offset", lit(24)),
    }
    hourly = (
        materialize(counts, "hours").union(empty_week).withColumns(calendar_columns)
    )
    weighted = hourly.join(
        _day_weights(hourly.filter(col("offset") < 0)), "day", "left"
    ).fillna({"weight": 0.0})
    return materialize(weighted, "weighed-hours")


def forecast_week(events: DataFrame, first_day: date) -> DataFrame:
    """Forecast hourly plays for the week starting on ``first_day``, using only earlier plays.

    The output includes each hour's ``actual`` and ``last_week`` play counts for comparison.
    """
    start_ms = midnight_millis(first_day)
    offset = col("offset")
    plays = col("plays")
    hourly = _hourly_plays(events, start_ms)

    def plays_in_week(start_offset: int) -> Column:
        return F.sum(
            when(
                offset.between(start_offset, start_offset + HOURS_PER_WEEK - 1), plays
            ).otherwise(0)
        )

    def share_of_day(column_name: str) -> Column:
        return try_divide(
            column_name, F.sum(column_name).over(Window.partitionBy("weekday"))
        )

    weekly_profile = (
        hourly.groupBy("weekday", "hour")
        .agg(
            plays_in_week(0).alias("actual"),
            plays_in_week(-HOURS_PER_WEEK).alias("last_week"),
            _weighted_sum(plays).alias("own"),
        )
        .withColumn("pooled", F.sum("own").over(Window.partitionBy("hour")))
        .withColumn("blended", col("own") + POOLED_PLAYS * share_of_day("pooled"))
    )
    return weekly_profile.join(
        _forecast_daily_levels(hourly.filter(offset < 0)), "weekday", "left"
    ).select(
        utc_time(start_ms + (col("weekday") * 24 + col("hour")) * HOUR).alias(
            "hour_start"
        ),
        "actual",
        "last_week",
        greatest(col("level") * share_of_day("blended"), lit(0.0)).alias("forecast"),
    )


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_WEEK
) -> DataFrame:
    """Forecast a week of hourly plays for capacity planning."""
    return forecast_week(read_table(spark, data_dir, LOG_EVENTS), first_day)
