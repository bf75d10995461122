"""Null checks. Empty strings and NaN count as present, whereas ``DataFrame.dropna`` treats NaN as missing."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def all_present(*columns: str) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))


def first_missing_reason(*columns: str) -> Column:
    """Return ``missing_<name>`` for the first null column, or null if all are present."""
    return coalesce(*(when(col(name).isNull(), f"missing_{name}") for name in columns))
