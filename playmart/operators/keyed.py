"""Deduplicate, rank, diff and upsert rows by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from playmart.operators.sieve import BloomFilter
from playmart.scratch import materialize
from playmart.session import fits_binary_broadcast, fits_broadcast


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Iterable[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[str]
) -> DataFrame:
    """Return the entire first row per key, ordered by ``order_by``. Each task shuffles one row per key."""
    return _one_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[str]
) -> DataFrame:
    """Return the entire last row per key, ordered by ``order_by``. Each task shuffles one row per key."""
    return _one_per_key(df, keys, order_by, max_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, ordered by ``order_by`` and numbered from 1 in ``position``.

    Spark applies the limit in every task before the shuffle, so no task receives all rows of a hot key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def exclude_keys(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Keys should be unique and non-null on both sides."""
    return df.join(existing.select(*keys), list(keys), "left_anti").select(*df.columns)


def deduplicate_new_keys(
    df: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Iterable[str] = (),
) -> DataFrame:
    """Return the first row for each key that is not in ``existing``. Keys may repeat, and nulls compare equal.

    Existing keys are added as rows that sort first, so one aggregation both deduplicates and excludes them.
    """
    combined = union_all(
        [
            df.withColumn("_new", lit(True)),
            existing.select(*keys, lit(False).alias("_new")),
        ]
    )
    if set(keys) == set(df.columns):
        deduplicated = combined.groupBy(*keys).agg(F.min("_new").alias("_new"))
    else:
        deduplicated = first_per_key(combined, keys, ["_new", *order_by])
    return deduplicated.filter("_new").select(*df.columns)


def deduplicate_mostly_new_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], order_by: Iterable[str]
) -> DataFrame:
    """Deduplicate like ``deduplicate_new_keys``, optimized for wide rows with few duplicate or existing keys.

    A row whose key hash occurs only once is unique, so it is kept without a shuffle. The rest are deduplicated
    by key. If their hashes are too many to broadcast, a Bloom filter of them selects the rows to deduplicate.
    """
    if fits_broadcast(df):
        return deduplicate_new_keys(df, existing, keys, order_by)
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    hashes = (
        df.select(key_hash, lit(True))
        .union(existing.select(key_hash, lit(False)))
        .toDF("_hash", "_new")
    )
    flagged = hashes.groupBy("_hash").agg(
        (F.max("_new") & (count("*") > 1)).alias("_contested")
    )
    conflicts = materialize(flagged.filter("_contested").select("_hash"), "contested")
    bloom = (
        None
        if fits_binary_broadcast(conflicts)
        else BloomFilter(conflicts, col("_hash"))
    )

    def filter_rows(side: DataFrame, conflicting: bool) -> DataFrame:
        if bloom:
            return (
                bloom.flag(side, key_hash, "_competes")
                .filter(col("_competes") == conflicting)
                .drop("_competes")
            )
        return side.join(
            broadcast(conflicts),
            key_hash == col("_hash"),
            "left_semi" if conflicting else "left_anti",
        )

    deduplicated = deduplicate_new_keys(
        filter_rows(df, conflicting=True),
        filter_rows(existing, conflicting=True),
        keys,
        order_by,
    )
    return filter_rows(df, conflicting=False).unionByName(deduplicated)


def upsert_by_key(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by key and return the result. Null keys compare equal."""
    combined = existing.withColumn("_update", lit(False)).unionByName(
        updates.withColumn("_update", lit(True))
    )
    return last_per_key(combined, keys, ["_update"]).drop("_update")


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the two sides. Nulls compare equal.

    ``surplus`` is the row's count in ``left`` minus its count in ``right``.
    """
    signed = left.withColumn("surplus", lit(1)).unionByName(
        right.withColumn("surplus", lit(-1))
    )
    return (
        signed.groupBy(*left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") != 0)
    )
