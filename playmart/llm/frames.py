"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from playmart.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def utf8(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a sort tiebreaker."""
    columns = (col("`" + name.replace("`", "``") + "`") for name in df.columns)
    return xxhash64(struct(*columns).cast("string"))


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and keep ``n_chars`` in sync if that column exists."""
    updates = {"text": text}
    if "n_chars" in df.columns:
        length = F.length(text).cast(df.schema["n_chars"].dataType)
        updates["n_chars"] = when(text != col("text"), length).otherwise(col("n_chars"))
    return df.withColumns(updates)


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame to a scratch table and let Spark clean up its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
