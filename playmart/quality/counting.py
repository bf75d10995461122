"""Aggregation helpers shared by the data quality checks."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, when


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute several structs of aggregates in one pass, and return one row per struct, even for empty input."""
    return df.agg(array(*agg_structs).alias("lines")).select(inline("lines"))


def profile_keys(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return a single-row profile of a key column: total ``rows``, ``null_rows`` and distinct ``keys``.

    ``stored_rows`` and ``stored_keys`` count the rows and keys that have a match in ``existing``. Rows are
    aggregated by key before the join, so hot keys and nulls do not cause skew.
    """

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    key_counts = (
        df.groupBy(key)
        .count()
        .join(existing.select(key, lit(True).alias("is_stored")), key, "left")
    )
    return key_counts.agg(
        count_rows_where(lit(True)).alias("rows"),
        count_rows_where(col(key).isNull()).alias("null_rows"),
        count_rows_where(col("is_stored")).alias("stored_rows"),
        count(key).alias("keys"),
        count("is_stored").alias("stored_keys"),
    )
