"""Extract plays from the activity log and map them to warehouse column names and types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from playmart.functions.events import has_valid_time, has_valid_user, is_play
from playmart.functions.times import utc_time
from playmart.schema import SOURCE_POSITION_FIELDS, LOG_EVENTS, PLAY_FIELDS
from playmart.sources.tables import read_table

STAGING_VIEW = "staged_plays"


def filter_user_events(events_df: DataFrame) -> DataFrame:
    """Keep events with a valid timestamp and user, regardless of page, and add the numeric ``user_id``."""
    valid_df = events_df.filter(has_valid_time() & has_valid_user())
    return valid_df.withColumn("user_id", col("userId").try_cast("bigint"))


def valid_plays(events_df: DataFrame) -> DataFrame:
    """Return plays with a valid timestamp and user, without deduplicating rows or cleaning values."""
    return filter_user_events(events_df.filter(is_play())).select(
        *SOURCE_POSITION_FIELDS,
        "ts",
        utc_time(col("ts")).alias("start_time"),
        "user_id",
        col("firstName").alias("first_name"),
        col("lastName").alias("last_name"),
        "gender",
        "level",
        "song",
        "artist",
        "length",
        col("sessionId").cast("string").alias("session_id"),
        "location",
        col("userAgent").alias("user_agent"),
    )


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid plays from the parsed log in a data directory."""
    return valid_plays(read_table(spark, data_dir, LOG_EVENTS))


def stage_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the typed plays as the temporary view ``staged_plays``.

    ``play_key`` concatenates session ID and timestamp. Duplicate plays share it, and it is null without a session ID.
    """
    play_key = concat("session_id", lit("-"), col("ts").cast("string"))
    staged_df = read_plays(spark, data_dir).select(
        *SOURCE_POSITION_FIELDS, play_key.alias("play_key"), *PLAY_FIELDS
    )
    staged_df.createOrReplaceTempView(STAGING_VIEW)
    return spark.table(STAGING_VIEW)
