"""Bitmaps of integer keys, such as fact ids or file line numbers, packing 64 consecutive keys per row.

A bitmap can still be broadcast when a list of its keys is far too large, so wide rows can be filtered
without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
)

from playmart.scratch import materialize
from playmart.session import fits_binary_broadcast


class KeyBitmap:
    """An exact set of keys whose last column is an integer. A key containing a null never matches."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        *prefix_cols, int_col = keys
        self._address = [*prefix_cols, "_word"]
        self._word = shiftright(int_col, 6)
        self._bit = call_function(
            "shiftleft", lit(1).cast("bigint"), col(int_col).bitwiseAND(63).cast("int")
        )
        words = (
            rows.withColumn("_word", self._word)
            .groupBy(*self._address)
            .agg(bit_or(self._bit).alias("_bits"))
        )
        self._words = materialize(words, "marks")
        self.fit_broadcast = fits_binary_broadcast(self._words)

    def flag(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether the row's key is in the bitmap."""
        words = broadcast(self._words) if self.fit_broadcast else self._words
        joined = rows.withColumn("_word", self._word).join(words, self._address, "left")
        is_member = coalesce(col("_bits").bitwiseAND(self._bit) != 0, lit(False))
        return joined.select(*rows.columns, is_member.alias(output_col))

    def unmarked(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the bitmap."""
        return self.flag(rows, "_marked").filter(~col("_marked")).drop("_marked")

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter rows to the bitmap's keys before a join that would drop the rest, unless that needs a shuffle."""
        return (
            self.flag(rows, "_marked").filter("_marked").drop("_marked")
            if self.fit_broadcast
            else rows
        )
