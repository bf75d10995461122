"""Dictionary-encode long, frequently repeated strings, such as user agents, to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    monotonically_increasing_id,
    octet_length,
    when,
)

from playmart.scratch import materialize
from playmart.session import broadcast_limit, fits_broadcast

MAX_ENCODED_VALUE_BYTES = 256


def _build_dictionary(df: DataFrame, column: str, max_entries: int) -> DataFrame:
    """Assign codes to a column's most frequent values. Codes are materialized so that all tasks see the same ones."""
    values = df.select(col(column).alias("_text")).filter(
        octet_length("_text") <= MAX_ENCODED_VALUE_BYTES
    )
    most_frequent = (
        values.groupBy("_text")
        .count()
        .orderBy(desc("count"), "_text")
        .limit(max_entries)
    )
    dictionary = most_frequent.select(
        "_text", monotonically_increasing_id().alias(f"_code_{column}")
    )
    return broadcast(materialize(dictionary, "codes"))


def rebalance(df: DataFrame, key: str, encode_cols: Sequence[str] = ()) -> DataFrame:
    """Rebalance the rows by ``key`` into reasonably sized partitions, leaving their values unchanged.

    Values in ``encode_cols`` are dictionary-encoded for the shuffle, up to the broadcast limit; the rest are
    shuffled as is. Each encoded column costs an extra scan, so ``df`` should be read directly from storage.
    """
    max_entries = broadcast_limit(df.sparkSession) // MAX_ENCODED_VALUE_BYTES
    if not encode_cols or max_entries < 1 or fits_broadcast(df):
        return df.hint("rebalance", key)
    result = df
    dictionaries = {
        column: _build_dictionary(df, column, max_entries) for column in encode_cols
    }
    for column, dictionary in dictionaries.items():
        unencoded = when(isnull("_text"), col(column))
        result = (
            result.join(dictionary, col(column) == col("_text"), "left")
            .withColumn(column, unencoded)
            .drop("_text")
        )
    result = result.hint("rebalance", key)
    for column, dictionary in dictionaries.items():
        decoded = coalesce("_text", column)
        result = (
            result.join(dictionary, f"_code_{column}", "left")
            .withColumn(column, decoded)
            .drop("_text")
        )
    return result.select(*df.columns)
