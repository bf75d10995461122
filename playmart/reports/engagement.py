"""Engagement reports: active users, cohort retention and free-to-paid conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from playmart.functions.events import (
    FREE,
    PAID,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_play,
)
from playmart.functions.nulls import all_present
from playmart.functions.times import utc_day, week_start
from playmart.operators.joins import skew_join
from playmart.operators.keyed import union_all
from playmart.schema import LOG_EVENTS, SONGPLAYS
from playmart.scratch import materialize
from playmart.sources.tables import read_table
from playmart.star.plays import filter_user_events
from playmart.warehouse.exports import open_star


def rolling_audience(songplays: DataFrame) -> DataFrame:
    """Count daily, trailing 7-day and trailing 28-day active users, plus new users, for each day.

    A user is counted once per window, by their latest active day in it. Each active day starts an interval
    that ends at the user's next active day, capped at 28 days. Intervals are aggregated before being
    exploded into dates, which avoids a 28x fan-out of user-level rows.
    """
    day = col("day")
    interval_days = col("lasts")
    offset = col("offset")
    user_count = col("count")
    user_window = Window.partitionBy("user_id").orderBy("day")
    interval_counts = (
        songplays.select("user_id", col("start_time").cast("date").alias("day"))
        .distinct()
        .select(
            day,
            least(datediff(lead(day).over(user_window), day), lit(28)).alias("lasts"),
            lag(day).over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "lasts", "is_new")
        .count()
    )
    return (
        interval_counts.withColumn(
            "offset", explode(sequence(lit(0), interval_days - 1))
        )
        .groupBy(date_add(day, offset).alias("day"))
        .agg(
            F.sum(when(offset == 0, user_count)).alias("daily_users"),
            F.sum(when(offset < 7, user_count)).alias("users_7d"),
            F.sum(user_count).alias("users_28d"),
            F.sum(when((offset == 0) & col("is_new"), user_count).otherwise(0)).alias(
                "new_users"
            ),
        )
        .filter(all_present("daily_users"))
        .withColumn("stickiness", col("daily_users") / col("users_28d"))
    )


def cohort_retention(songplays: DataFrame) -> DataFrame:
    """Compute weekly retention, with users assigned to cohorts by the week of their first play."""
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohort_activity = (
        songplays.select("user_id", week_start(col("start_time")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_users"))
    )
    # The whole cohort is active in its first week, so the maximum active user count is the cohort size.
    cohort_users = (
        F.max("active_users")
        .over(Window.partitionBy("cohort_week"))
        .alias("cohort_users")
    )
    return cohort_activity.select(
        "cohort_week", "weeks_later", cohort_users, "active_users"
    ).withColumn("retention", col("active_users") / col("cohort_users"))


def _advance_funnel(users: DataFrame, events: DataFrame, page: str) -> DataFrame:
    """Keep users who view ``page`` at or after ``reached``, and update ``reached`` to the first such view."""
    page_views = events.filter(col("page") == page).select("user_id", "ts").distinct()
    return (
        skew_join(page_views, users, ["user_id"], where=col("ts") >= col("reached"))
        .groupBy("user_id", "start_week", "last_paid_play")
        .agg(F.min("ts").alias("reached"))
    )


def funnel_by_week(events: DataFrame) -> DataFrame:
    """Count users by start week at each funnel step: free play, upgrade view, upgrade submission, paid play.

    Plays make up most of the log, so they are scanned once and aggregated to two timestamps per user.
    Only the infrequent upgrade page events are joined.
    """
    events = filter_user_events(events)
    user_times = (
        events.filter(is_play())
        .groupBy("user_id")
        .agg(
            F.min(when(col("level") == FREE, col("ts"))).alias("reached"),
            F.max(when(col("level") == PAID, col("ts"))).alias("last_paid_play"),
        )
        .filter(all_present("reached"))
    )
    started = materialize(
        user_times.withColumn("start_week", week_start(utc_day(col("reached")))),
        "funnel",
    )
    viewed = _advance_funnel(started, events, UPGRADE_PAGE)
    submitted = _advance_funnel(viewed, events, SUBMIT_UPGRADE_PAGE)
    steps = union_all(
        [
            started.select("start_week", lit(True).alias("started")),
            viewed.select("start_week", lit(True).alias("viewed")),
            submitted.select(
                "start_week",
                lit(True).alias("submitted"),
                (col("last_paid_play") >= col("reached")).alias("converted"),
            ),
        ]
    )
    return steps.groupBy("start_week").agg(
        *(count_if(step).alias(step) for step in steps.columns[1:])
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, 7-day and 28-day active user counts."""
    return rolling_audience(open_star(spark, data_dir).read(SONGPLAYS))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each weekly cohort of new listeners."""
    return cohort_retention(open_star(spark, data_dir).read(SONGPLAYS))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the free-to-paid conversion funnel by the week of each user's first free play."""
    return funnel_by_week(read_table(spark, data_dir, LOG_EVENTS))
