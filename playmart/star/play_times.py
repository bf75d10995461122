"""The time dimension: distinct play start times and their calendar attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.times import CALENDAR_PARTS
from playmart.star.plays import read_plays


def build_time_dimension(plays_df: DataFrame) -> DataFrame:
    """Return one row per distinct play start time. Only the timestamp column is shuffled."""
    timestamps_df = plays_df.select("start_time").distinct()
    return timestamps_df.withColumns(
        {name: extract("start_time") for name, extract in CALENDAR_PARTS.items()}
    )


def list_play_days(plays_df: DataFrame) -> list[str]:
    """Collect the distinct UTC play dates. The result size is bounded by the date range, not the data volume."""
    days_df = plays_df.select(col("start_time").cast("date").alias("day")).distinct()
    return sorted(row.day.isoformat() for row in days_df.collect())


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the log."""
    return build_time_dimension(read_plays(spark, data_dir))
