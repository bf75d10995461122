"""Express aggregated counts as shares of their group total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from playmart.operators.joins import skew_join
from playmart.scratch import materialize


def with_share(counts: DataFrame, value_col: str, within: str) -> DataFrame:
    """Add ``share``: ``value_col`` divided by its total per ``within`` group. Nulls form their own group.

    The counts are materialized to avoid recomputing the upstream plan. Totals are joined back rather than
    computed over a window, because group size is unbounded.
    """
    counts = materialize(counts, "counts")
    grouped = counts.withColumn("_group", struct(within))
    joined = skew_join(
        grouped,
        grouped.groupBy("_group").agg(F.sum(value_col).alias("_total")),
        ["_group"],
    )
    return joined.select(
        *counts.columns, (col(value_col) / col("_total")).alias("share")
    )
