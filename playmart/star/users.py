"""The users dimension, derived from the user attributes on each play."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when

from playmart.functions.nulls import all_present
from playmart.functions.times import utc_time
from playmart.operators.keyed import last_per_key
from playmart.operators.ordered import collapse_consecutive_runs
from playmart.schema import SOURCE_POSITION_FIELDS, USERS
from playmart.star.plays import read_plays

IDENTITY_COLUMNS = ("first_name", "last_name", "gender")


def _filter_complete_user_rows(plays_df: DataFrame) -> DataFrame:
    """Keep plays with complete user attributes. Excluded plays are still loaded into the fact table."""
    return plays_df.filter(all_present(*IDENTITY_COLUMNS, "level"))


def get_latest_users(plays_df: DataFrame) -> DataFrame:
    """Return each user's attributes from their last complete play in arrival order. Used for rebuilds."""
    user_records_df = _filter_complete_user_rows(plays_df).select(
        *USERS.columns, *SOURCE_POSITION_FIELDS
    )
    return last_per_key(user_records_df, USERS.key, SOURCE_POSITION_FIELDS).select(
        *USERS.columns
    )


def build_user_updates(plays_df: DataFrame) -> DataFrame:
    """Return each user's first identity attributes and last tier, in arrival order.

    This is equivalent to upserting the plays one at a time. It also supports streaming DataFrames.
    """
    arrival_order = struct(*SOURCE_POSITION_FIELDS)
    return (
        _filter_complete_user_rows(plays_df)
        .groupBy("user_id")
        .agg(
            min_by(struct(*IDENTITY_COLUMNS), arrival_order).alias("identity"),
            max_by("level", arrival_order).alias("level"),
        )
        .select("user_id", "identity.*", "level")
    )


def merge_users(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert users: insert new users and update only the tier of existing ones.

    ``action`` marks each row as ``inserted``, ``updated`` or ``kept``. Additional columns in ``existing_df``
    are preserved.
    """
    old, new = col("old"), col("new")
    joined_df = existing_df.select("user_id", struct("*").alias("old")).join(
        updates_df.select("user_id", struct("*").alias("new")), "user_id", "full"
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNotNull() & ~old["level"].eqNullSafe(new["level"]), "updated")
        .otherwise("kept")
    )
    return joined_df.select(
        "user_id",
        *(
            when(old.isNull(), new[name]).otherwise(old[name]).alias(name)
            for name in IDENTITY_COLUMNS
        ),
        when(new.isNull(), old["level"]).otherwise(new["level"]).alias("level"),
        *(
            old[name].alias(name)
            for name in existing_df.columns
            if name not in USERS.columns
        ),
        action.alias("action"),
    )


def get_latest_users_by_time(plays_df: DataFrame) -> DataFrame:
    """Return each user's latest attributes by event time, and flag tiers that differ from the last to arrive."""
    return (
        _filter_complete_user_rows(plays_df)
        .groupBy("user_id")
        .agg(
            max_by(
                struct(*IDENTITY_COLUMNS, "level"),
                struct("ts", *SOURCE_POSITION_FIELDS),
            ).alias("latest"),
            utc_time(F.max("ts")).alias("last_play"),
            max_by("level", struct(*SOURCE_POSITION_FIELDS)).alias("arrival_level"),
        )
        .select("user_id", "latest.*", "last_play", "arrival_level")
        .withColumn("differs", col("level") != col("arrival_level"))
    )


def build_tier_history(plays_df: DataFrame) -> DataFrame:
    """Collapse each user's plays, in event-time order, into tier periods. The current period has no ``valid_to``."""
    tiers_df = plays_df.filter(all_present("level")).select(
        "user_id", "level", "ts", *SOURCE_POSITION_FIELDS
    )
    periods_df = collapse_consecutive_runs(
        tiers_df, ["user_id"], ["ts", *SOURCE_POSITION_FIELDS], "level"
    ).select(
        "user_id",
        col("run_no").alias("period_no"),
        "level",
        utc_time(col("first")).alias("valid_from"),
        col("rows").alias("plays"),
    )
    period_ends_df = periods_df.select(
        "user_id",
        (col("period_no") - 1).alias("period_no"),
        col("valid_from").alias("valid_to"),
    )
    return periods_df.join(period_ends_df, ["user_id", "period_no"], "left").select(
        "user_id", "period_no", "level", "valid_from", "valid_to", "plays"
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users dimension from the log, using each user's last play in arrival order."""
    return get_latest_users(read_plays(spark, data_dir))


def users_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users dimension by event time, and flag tiers that late-arriving rows would make stale."""
    return get_latest_users_by_time(read_plays(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's tier, which the users dimension overwrites."""
    return build_tier_history(read_plays(spark, data_dir))
