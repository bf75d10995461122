"""Equi-joins that salt hot keys, such as a hit song or a shared account, to spread them over many tasks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from playmart.session import fits_broadcast, shuffle_partitions

# A hot key is split into salt buckets of at most a quarter of an average shuffle partition.
PIECES_PER_PARTITION = 4

# Minimum target bucket size. One task easily handles fewer rows than this, regardless of skew.
SMALLEST_PIECE = 1_000


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets (``pieces``) for each hot key, by key hash."""

    pieces: Mapping[int, int]

    @classmethod
    def count(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        partners: DataFrame | None = None,
        weight: Column | None = None,
    ) -> "HotKeys":
        """Detect hot keys, including null, in one pass over the key columns.

        A key's cost is its row count, multiplied by its row count in ``partners`` if given. A key is hot
        if it exceeds ``1 / max_buckets`` of the total cost. Fewer than ``max_buckets`` keys can do so, so
        the result is bounded by the number of shuffle partitions rather than the data size. If rows differ
        in cost, pass ``weight`` to count each one as that many rows.
        """
        if partners is None and fits_broadcast(rows):
            return cls({})

        def aggregate_by_key(df: DataFrame, agg_expr: Column, name: str) -> DataFrame:
            return df.groupBy(xxhash64(*keys).alias("key_hash")).agg(
                agg_expr.cast("double").alias(name)
            )

        counts = aggregate_by_key(
            rows, F.count("*") if weight is None else F.sum(weight), "rows"
        )
        cost = col("rows")
        if partners is not None:
            counts = counts.join(
                aggregate_by_key(partners, F.count("*"), "partners"), "key_hash", "left"
            )
            cost *= coalesce("partners", lit(1))
        max_buckets = PIECES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
        bucket_size = greatest(
            counts.agg(F.sum(cost)).scalar() / max_buckets, lit(SMALLEST_PIECE)
        )
        bucket_counts = counts.select(
            "key_hash", ceil(least(cost / bucket_size, "rows")).alias("pieces")
        )
        return cls(dict(bucket_counts.filter(col("pieces") > 1).collect()))

    @classmethod
    def count_each(cls, rows: DataFrame, keys: Sequence[str]) -> dict[str, "HotKeys"]:
        """Detect the hot values of several single-column keys in one pass."""
        hot_keys: dict[str, dict[int, int]] = {key: {} for key in keys}
        if keys and not fits_broadcast(rows):
            hashes = rows.select(
                posexplode(array(*map(xxhash64, keys))).alias("key_no", "key_hash")
            )
            counts = hashes.groupBy("key_no", "key_hash").count()
            max_buckets = (
                len(keys) * PIECES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
            )
            bucket_size = greatest(
                counts.agg(F.sum("count")).scalar() / max_buckets, lit(SMALLEST_PIECE)
            )
            bucket_counts = counts.select(
                "key_no", "key_hash", ceil(col("count") / bucket_size).alias("pieces")
            )
            for key_index, key_hash, num_buckets in bucket_counts.filter(
                col("pieces") > 1
            ).collect():
                hot_keys[keys[key_index]][key_hash] = num_buckets
        return {key: cls(buckets_by_hash) for key, buckets_by_hash in hot_keys.items()}

    def with_pieces(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Add ``_pieces``, the key's number of salt buckets, which is null if the key is not hot."""
        values_sql = ", ".join(
            f"({hot_hash}L, {num_buckets})"
            for hot_hash, num_buckets in self.pieces.items()
        )
        bucket_counts = rows.sparkSession.sql(
            f"VALUES {values_sql} AS hot(_hot_hash, _pieces)"
        )
        return rows.join(
            broadcast(bucket_counts), key_hash == col("_hot_hash"), "left"
        ).drop("_hot_hash")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    fans_out: bool = False,
    counted_on: DataFrame | HotKeys | None = None,
    salted_by: Sequence[str] = (),
    repeated: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys`` and an optional ``where`` condition, mitigating key skew.

    A lookup within the session's broadcast limit is left for Spark to broadcast. Above the limit, the
    rows of each hot key are salted and only that key's lookup rows are replicated, once per salt. The
    salt is a hash of the ``salted_by`` columns, or of the whole row by default, so partitioning is
    deterministic across task retries; the hashed columns should therefore distinguish the rows.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Set ``fans_out`` if the lookup also has
    duplicate keys; skew is then measured in row pairs per key. Hot keys are detected on ``rows`` unless
    ``counted_on`` provides a cheaper DataFrame with the same keys, or precomputed ``HotKeys``.

    Set ``repeated`` for a join that runs in every pass of an iterative algorithm. Its lookup is never
    broadcast, since each pass would collect a new one on the driver.
    """
    if not repeated and fits_broadcast(lookup):
        hot_keys = HotKeys({})
    elif isinstance(counted_on, HotKeys):
        hot_keys = counted_on
    else:
        hot_keys = HotKeys.count(
            rows if counted_on is None else counted_on,
            keys,
            lookup if fans_out else None,
        )

    join_keys = list(keys)
    if hot_keys.pieces:
        key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
        salt = coalesce(pmod(F.hash(*(salted_by or rows.columns)), "_pieces"), lit(0))
        all_salts = explode(sequence(lit(0), coalesce(col("_pieces") - 1, lit(0))))
        rows = (
            hot_keys.with_pieces(rows, key_hash)
            .withColumn("_salt", salt)
            .drop("_pieces")
        )
        lookup = (
            hot_keys.with_pieces(lookup, key_hash)
            .withColumn("_salt", all_salts)
            .drop("_pieces")
        )
        join_keys.append("_salt")

    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    if repeated:
        lookup = lookup.hint("shuffle_hash")
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        "_salt", *aliases.values()
    )


def pair_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Perform a many-to-many inner join, distributing each key according to its number of candidate pairs."""
    if not fits_broadcast(right):
        return skew_join(left, right, keys, where=where, fans_out=True)
    if fits_broadcast(left):
        # A small input gets few partitions but can still produce many pairs, so repartition for parallelism.
        left = left.repartition(shuffle_partitions(left.sparkSession), *left.columns)
    return skew_join(left, broadcast(right), keys, where=where)


def narrowed_to(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter a large table to the keys of a small batch with a semi-join, before any shuffle.

    This is only an optimization, so it is skipped unless the batch's keys can be broadcast and the table's cannot.
    """
    if fits_broadcast(stored.select(*keys)) or not fits_broadcast(batch.select(*keys)):
        return stored
    return stored.join(batch.select(*keys).distinct(), list(keys), "left_semi").select(
        *stored.columns
    )
