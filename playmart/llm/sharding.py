"""Deterministically shuffle rows into evenly sized shards using only native Spark expressions.

Rows are numbered in key order, and a seeded permutation is applied to the row numbers. The mapping from row
number to shard and slot is purely arithmetic, as is its inverse.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from playmart.llm.frames import row_hash, unique_column_name
from playmart.operators.ordered import with_sequential_id

FEISTEL_STEPS = 8


def _quotient(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of 0 to ``size - 1`` (Black and Rogaway, 2002).

    A Feistel network permutes a domain of ``size`` rounded up to a perfect square, and cycle walking maps
    out-of-range values back into range. A walk visits each out-of-range value at most once, so the number of
    such values is an exact bound on its length.
    """

    size: int
    seed: int = 0

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _scramble(self, round_no: Column, half: Column) -> Column:
        return pmod(xxhash64(lit(self.seed).cast("long"), round_no, half), self._side)

    def _forwards(self, index: Column) -> Column:
        def apply_round(value: Column, round_no: Column) -> Column:
            left = _quotient(value, self._side)
            right = value % self._side
            return (
                right * self._side
                + (left + self._scramble(round_no, right)) % self._side
            )

        return aggregate(sequence(lit(1), lit(FEISTEL_STEPS)), index, apply_round)

    def _backwards(self, index: Column) -> Column:
        def invert_round(value: Column, round_no: Column) -> Column:
            right = _quotient(value, self._side)
            mixed = value % self._side
            return (
                pmod(mixed - self._scramble(round_no, right), self._side) * self._side
                + right
            )

        return aggregate(sequence(lit(FEISTEL_STEPS), lit(1)), index, invert_round)

    def _walk(self, index: Column, permute: Callable[[Column], Column]) -> Column:
        def cycle_walk(value: Column) -> Column:
            max_steps = when(value < self.size, 0).otherwise(self._side**2 - self.size)
            return aggregate(
                array_repeat(lit(0), max_steps),
                value,
                lambda x, _: when(x < self.size, x).otherwise(permute(x)),
            )

        return transform(array(permute(index.cast("long"))), cycle_walk)[0]

    def apply(self, row_no: Column) -> Column:
        """Return the shuffled position of a row number."""
        return self._walk(row_no, self._forwards)

    def invert(self, position: Column) -> Column:
        """Return the row number for a shuffled position, given as ``slot * n_shards + shard``."""
        return self._walk(position, self._backwards)


def assign_shards(
    df: DataFrame, n_shards: int, keys: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_no``, ``shard`` and ``slot``. Shard sizes differ by at most one, and slots are contiguous from 0.

    The result depends only on the data and the seed, not on partitioning. Every row gets its own slot: null
    keys sort first, ties on the keys are broken by a hash of the full row, and duplicate rows get separate
    slots. Text is passed through unchanged, and empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    sort_cols = {f"key_{i}": col(key) for i, key in enumerate(keys)} | {
        "tie": row_hash(df)
    }
    packed_df = df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in sort_cols.items()),
    )
    sorted_df = (
        packed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("row")
    )
    idx = unique_column_name(df, "number")
    pos = unique_column_name(df, "shuffled")
    indexed_df = with_sequential_id(sorted_df, idx, after=-1)
    shuffled_df = indexed_df.select(
        "row.*", idx, Permutation(indexed_df.count(), seed).apply(col(idx)).alias(pos)
    )
    return shuffled_df.withColumns(
        {
            "row_no": col(idx),
            "shard": (col(pos) % n_shards).cast("int"),
            "slot": _quotient(col(pos), n_shards),
        }
    ).drop(idx, pos)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order returns its rows in slot order.

    Rows are range-partitioned on (shard, slot), so a large shard is written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
