"""Ordered window calculations that avoid collecting all rows of a key in one task.

A plain window sorts all rows of a key on one executor. Here the rows are range-partitioned, each partition
is processed independently, and only small per-partition aggregates are combined across boundaries.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from playmart.operators.joins import HotKeys
from playmart.scratch import materialize

Order = Sequence[Column | str]

_RANGE_ID = "_slice"

# monotonically_increasing_id stores the row index in its lower 33 bits and the partition id in the upper bits.
_ROW_BITS = 33


def _assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition by ``keys`` and ``order_by``, and add each row's partition id.

    Range boundaries are sampled, so the result is materialized: every later pass must see the same ones.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(
        partitioned.withColumn(_RANGE_ID, spark_partition_id()), "slices"
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_preceding_ranges(
    df: DataFrame,
    range_id: Column,
    agg_expr: Column,
    combine: Callable[[int, int], int],
) -> Column:
    """Combine the aggregates of all preceding ranges. Collects one value per range to the driver."""

    def combine_non_null(acc: int | None, value: int | None) -> int | None:
        if acc is None or value is None:
            return value if acc is None else acc
        return combine(acc, value)

    aggs_by_range = dict(df.groupBy(range_id).agg(agg_expr).collect())
    ordered_aggs = [
        aggs_by_range.get(index) for index in range(max(aggs_by_range, default=0))
    ]
    prefix_aggs = [None, *accumulate(ordered_aggs, combine_non_null)]
    return get(
        from_json(lit(json.dumps(prefix_aggs)), "array<bigint>"), range_id.cast("int")
    )


def _with_range_offset(
    df: DataFrame, range_aggs: DataFrame, keys: Sequence[str], offset: Column
) -> DataFrame:
    """Add ``_carry``: the offset accumulated by the row's key in preceding ranges, or 0.

    Each range boundary splits at most one key, so fewer rows are broadcast than there are ranges.
    """
    offsets = range_aggs.select(*keys, _RANGE_ID, offset.alias("_carry")).filter(
        col("_carry").isNotNull()
    )
    return df.join(broadcast(offsets), [*keys, _RANGE_ID], "left").fillna({"_carry": 0})


def with_sequential_id(df: DataFrame, output_col: str, after: int = 0) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, in no particular order and without a shuffle.

    Each row's position in its partition is materialized first, so that a task retry cannot change the ids.
    """
    indexed = materialize(
        df.withColumn("_place", monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright("_place", _ROW_BITS)
    offset = coalesce(
        _aggregate_preceding_ranges(indexed, partition_id, count("*"), add), lit(0)
    )
    row_id = offset + col("_place").bitwiseAND(2**_ROW_BITS - 1) + after + 1
    return indexed.select(row_id.alias(output_col), *df.columns)


def with_preceding_max(
    df: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of the integer column ``value_col`` over all preceding rows, or null if there is none."""
    partitioned = _assign_range_partitions(df, [], order_by)
    local_max = F.max(value_col).over(
        _preceding_rows(Window.partitionBy(_RANGE_ID).orderBy(*order_by))
    )
    prior_ranges_max = _aggregate_preceding_ranges(
        partitioned, col(_RANGE_ID), F.max(value_col), max
    )
    return partitioned.withColumn(
        output_col, greatest(local_max, prior_ranges_max)
    ).drop(_RANGE_ID)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row. Keys must not be null."""
    partitioned = _assign_range_partitions(df, keys, order_by)
    totals = partitioned.groupBy(*keys, _RANGE_ID).agg(F.sum(value).alias("_total"))
    offset = F.sum("_total").over(
        _preceding_rows(Window.partitionBy(*keys).orderBy(_RANGE_ID))
    )
    window = (
        Window.partitionBy(*keys, _RANGE_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.sum(value).over(window) + col("_carry")
    return _with_range_offset(partitioned, totals, keys, offset).select(
        *df.columns, running_total.alias(output_col)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order_by``. Handles skewed keys; keys must not be null."""
    return with_running_total(df, keys, order_by, lit(1), output_col)


def with_lead_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    period: Column,
    value_cols: Sequence[str],
    num_leads: int = 1,
) -> DataFrame:
    """Add ``following``: the ``value_cols`` of the key's next ``num_leads`` rows, with null past its last row.

    ``period`` buckets the rows, typically by hour, and must be non-decreasing in ``order_by``. Most leads
    resolve within their own period. Only the first and last ``num_leads`` rows of each period are then
    shuffled by key, so no task holds more than one period or a few rows per period of a key. Skewed
    periods are range-partitioned first.
    """

    def build_lead_array(window: WindowSpec) -> Column:
        return array(
            *(
                lead(struct(*value_cols), offset).over(window)
                for offset in range(1, num_leads + 1)
            )
        )

    bucketed = df.withColumn("_period", period)
    period_keys = [*keys, "_period"]
    partitioned = bucketed.withColumn(_RANGE_ID, lit(0))
    if hot_key_hashes := HotKeys.count(bucketed, period_keys).pieces:
        is_hot = xxhash64(*period_keys).isin(*hot_key_hashes)
        partitioned = partitioned.filter(~is_hot).unionByName(
            _assign_range_partitions(bucketed.filter(is_hot), keys, order_by)
        )
    period_window = Window.partitionBy(*period_keys, _RANGE_ID).orderBy(*order_by)
    local_leads = partitioned.withColumns(
        {
            "following": build_lead_array(period_window),
            "_opens": row_number().over(period_window) <= num_leads,
        }
    ).withColumn("_closes", col("following")[num_leads - 1].isNull())
    boundary_leads = (
        local_leads.filter(col("_opens") | col("_closes"))
        .withColumn(
            "following", build_lead_array(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter("_closes")
    )
    return (
        local_leads.filter(~col("_closes"))
        .unionByName(boundary_leads)
        .drop("_period", _RANGE_ID, "_opens", "_closes")
    )


def collapse_consecutive_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value_col``. Keys and values must not be null.

    Returns one row per run with the keys, a 1-based ``run_no``, the value, the ``first`` value of the
    leading sort column and the run length in ``rows``.
    """
    partitioned = _assign_range_partitions(df, keys, order_by)
    range_window = Window.partitionBy(*keys, _RANGE_ID).orderBy(*order_by)
    partial_runs = (
        partitioned.withColumn(
            "_changed", col(value_col) != lag(value_col).over(range_window)
        )
        .withColumn(
            "_run",
            count_if("_changed").over(
                range_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, _RANGE_ID, "_run", value_col)
        .agg(F.min(order_by[0]).alias("first"), count("*").alias("rows"))
    )
    partial_runs = materialize(partial_runs, "runs")

    # The run offset grows by the number of value changes within the previous range and at the boundary.
    key_window = Window.partitionBy(*keys).orderBy(_RANGE_ID)
    changed_at_boundary = col("_opening") != lag("_closing").over(key_window)
    run_increments = (
        partial_runs.groupBy(*keys, _RANGE_ID)
        .agg(
            min_by(value_col, "_run").alias("_opening"),
            max_by(value_col, "_run").alias("_closing"),
            F.max("_run").alias("_changes"),
        )
        .withColumn(
            "_growth",
            lag("_changes").over(key_window) + changed_at_boundary.cast("int"),
        )
    )
    return (
        _with_range_offset(
            partial_runs, run_increments, keys, F.sum("_growth").over(key_window)
        )
        .groupBy(*keys, (col("_carry") + col("_run") + 1).alias("run_no"), value_col)
        .agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
    )
