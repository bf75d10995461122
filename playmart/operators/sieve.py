"""Bloom filter for pre-filtering join inputs without a shuffle when the key set is too large to broadcast."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
)

from playmart.scratch import materialize
from playmart.session import binary_broadcast_limit

# This sizing keeps the false positive rate below 1%.
KEYS_PER_WORD = 4
MAX_BITS_PER_KEY = 5

# A 64-bit word plus its index.
_WORD_BYTES = 12


class BloomFilter:
    """A Bloom filter over the ``key_hash`` of ``rows``. False positives are possible; false negatives are not.

    Its size is capped at the broadcast limit. Beyond that, more keys raise the false positive rate until all rows pass.
    """

    def __init__(self, rows: DataFrame, key_hash: Column):
        self._words = None
        max_words = binary_broadcast_limit(rows.sparkSession) // _WORD_BYTES
        if max_words < 1 or (num_keys := max(rows.count(), 1)) > 64 * max_words:
            return
        num_words = min(math.ceil(num_keys / KEYS_PER_WORD), max_words)
        bits_per_key = min(
            round(math.log(2) * 64 * num_words / num_keys), MAX_BITS_PER_KEY
        )
        bits = (
            expr(f"shiftleft(1L, int(shiftright(_sifted, {6 * n}) & 63))")
            for n in range(bits_per_key)
        )
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        self._word = pmod(shiftright("_sifted", 6 * MAX_BITS_PER_KEY), lit(num_words))
        hashes_by_word = rows.select(key_hash.alias("_sifted")).groupBy(
            self._word.alias("_word")
        )
        self._words = materialize(
            hashes_by_word.agg(bit_or(self._mask).alias("_bits")), "sieve"
        )

    def flag(self, rows: DataFrame, key_hash: Column, output_col: str) -> DataFrame:
        """Add a boolean column that is false only if the row's ``key_hash`` is definitely not in the filter."""
        if self._words is None:
            return rows.withColumn(output_col, lit(True))
        hashed = rows.withColumn("_sifted", key_hash)
        joined = hashed.join(broadcast(self._words), self._word == col("_word"), "left")
        might_contain = coalesce(
            col("_bits").bitwiseAND(self._mask) == self._mask, lit(False)
        )
        return joined.select(*rows.columns, might_contain.alias(output_col))
