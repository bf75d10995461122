"""Audience reports by demographics, location and platform."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc_nulls_last,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode_outer,
    grouping_id,
    lit,
    min_by,
    nullif,
    regexp_extract,
    split,
    struct,
    substring_index,
    when,
)

from playmart.operators.joins import skew_join
from playmart.operators.shares import with_share
from playmart.schema import SONGPLAYS, TIME, USERS
from playmart.warehouse.exports import open_star


def extract_platform(user_agent: Column) -> Column:
    """Extract the token after the first opening parenthesis of a user agent, or null if there is none."""
    return nullif(regexp_extract(user_agent, r"\(([^ ;)]*)", 1), lit(""))


def extract_states(location: Column) -> Column:
    """The distinct states in a location such as ``Aln-Bry, QB-ZC``; null or empty if it names none."""
    state_codes = split(substring_index(location, ", ", -1), "-")
    return when(location.contains(", "), array_distinct(array_remove(state_codes, "")))


def most_active_users(
    songplays: DataFrame, users: DataFrame, limit: int = 10, all_levels: bool = False
) -> DataFrame:
    """Return the top (user, location) pairs by play count.

    Unless ``all_levels`` is set, only plays on the user's current tier count, as in a natural join of the
    two tables. Facts are aggregated before the join, so high-volume users contribute only a few rows.
    """
    join_keys = ["user_id"] if all_levels else ["user_id", "level"]
    play_counts = songplays.groupBy(*join_keys, "location").agg(
        count("*").alias("plays")
    )
    full_name = concat("first_name", lit(" "), "last_name").alias("full_name")
    return (
        play_counts.join(users, join_keys)
        .select("user_id", full_name, "gender", "location", "plays")
        .orderBy(desc("plays"), "user_id", asc_nulls_last("location"))
        .limit(limit)
    )


def platform_usage(songplays: DataFrame) -> DataFrame:
    """Count plays and listeners per platform and tier, with each platform's share of the tier's plays."""
    usage = songplays.groupBy(
        extract_platform(col("user_agent")).alias("platform"), "level"
    ).agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    return with_share(usage, "plays", within="level")


def state_audiences(songplays: DataFrame) -> DataFrame:
    """Return each state's play count, listener count and top listener. Multi-state plays count in each state."""
    user_state_plays = (
        songplays.groupBy("user_id", "location")
        .count()
        .withColumn("state", explode_outer(extract_states(col("location"))))
        .groupBy("state", "user_id")
        .agg(F.sum("count").alias("plays"))
    )
    return user_state_plays.groupBy("state").agg(
        F.sum("plays").alias("plays"),
        count("*").alias("listeners"),
        min_by("user_id", struct(-col("plays"), "user_id")).alias("top_user_id"),
        F.max("plays").alias("top_user_plays"),
    )


def cube_audience(
    songplays: DataFrame, users: DataFrame, time_dim: DataFrame
) -> DataFrame:
    """Count plays, listeners and sessions for every grouping set of tier, gender and weekday.

    ``rolled_up`` is a bitmask of the aggregated dimensions: tier = 4, gender = 2, weekday = 1. Facts are
    pre-aggregated to roughly one row per session before the cube expands them.
    """
    facts = songplays.select(
        "songplay_id", "start_time", "user_id", "session_id", "level"
    )
    plays_per_session = (
        skew_join(facts, time_dim.select("start_time", "weekday"), TIME.key, "left")
        .groupBy("user_id", "session_id", "level", "weekday")
        .count()
    )
    return (
        skew_join(
            plays_per_session,
            users.select("user_id", "gender"),
            USERS.key,
            "left",
            counted_on=facts,
        )
        .cube("level", "gender", "weekday")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            count_distinct("session_id").alias("sessions"),
        )
        .select(
            "rolled_up", "level", "gender", "weekday", "plays", "listeners", "sessions"
        )
    )


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten users by plays on their current tier, with their location."""
    star = open_star(spark, data_dir)
    return most_active_users(star.read(SONGPLAYS), star.read(USERS))


def top_users_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most active users, including plays on their previous tiers."""
    star = open_star(spark, data_dir)
    return most_active_users(star.read(SONGPLAYS), star.read(USERS), all_levels=True)


def users_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user counts by gender, including unknown gender."""
    return (
        open_star(spark, data_dir)
        .read(USERS)
        .groupBy("gender")
        .agg(count("*").alias("users"))
    )


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report platform usage by subscription tier."""
    return platform_usage(open_star(spark, data_dir).read(SONGPLAYS))


def listeners_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audience size and top listener for each state."""
    return state_audiences(open_star(spark, data_dir).read(SONGPLAYS))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audience by tier, gender and weekday, with all subtotals."""
    star = open_star(spark, data_dir)
    return cube_audience(star.read(SONGPLAYS), star.read(USERS), star.read(TIME))
