"""Type, unique key and NOT NULL constraints, which Parquet does not enforce."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    raise_error,
    when,
)

from playmart.functions.nulls import all_present
from playmart.schema import Table


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint."""


@dataclass(frozen=True)
class WriteStats:
    """Statistics for a write: row count, partitions written, and the maximum key if it is numeric."""

    rows: int
    sections: list[str]
    last_id: int | None


def _checked_cast(table: Table, name: str, data_type: str) -> Column:
    """Cast a column, failing the job on an invalid value regardless of ANSI mode."""
    value = col(name).try_cast(data_type)
    message = concat(
        lit(f"{table.name}.{name} must be {data_type}, not "), col(name).cast("string")
    )
    return when(col(name).isNotNull() & value.isNull(), raise_error(message)).otherwise(
        value
    )


def conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select and cast columns by name to match the table schema, filling missing columns with nulls."""
    source_types = dict(df.dtypes)

    def conform_column(name: str, data_type: str) -> Column:
        if name not in source_types:
            return lit(None).cast(data_type).alias(name)
        return (
            col(name)
            if source_types[name] == data_type
            else _checked_cast(table, name, data_type).alias(name)
        )

    return df.select(
        *(
            conform_column(*field)
            for field in {**table.columns, **table.lineage}.items()
        )
    )


class WriteValidator:
    """Collects statistics and checks NOT NULL constraints during a write, without an extra pass over the data."""

    def __init__(self, table: Table):
        self._table = table
        self._observation = Observation()

    def watch(self, df: DataFrame, partition: Column | None = None) -> DataFrame:
        table = self._table
        has_numeric_key = (
            len(table.key) == 1 and table.columns[table.key[0]] == "bigint"
        )
        is_complete = all_present(*table.required)
        partitions = array()
        if partition is not None:
            is_complete = is_complete & partition.isNotNull()
            partitions = collect_set(partition)
        return df.observe(
            self._observation,
            F.count("*").alias("rows"),
            count_if(~is_complete).alias("incomplete"),
            array_join(partitions.cast("array<string>"), " ").alias("sections"),
            F.max(table.key[0] if has_numeric_key else lit(None).cast("bigint")).alias(
                "last_id"
            ),
        )

    def verdict(self) -> WriteStats:
        """Return the statistics of the completed write, or raise ``ConstraintViolation``."""
        table = self._table
        metrics = self._observation.get
        if metrics["incomplete"]:
            required = ", ".join(table.required)
            raise ConstraintViolation(
                f"{table.name}: {metrics['incomplete']} rows lack a required value ({required})"
            )
        return WriteStats(
            metrics["rows"], sorted(metrics["sections"].split()), metrics["last_id"]
        )


def verify_unique_key(table: Table, df: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if ``df`` contains duplicate keys."""
    if table.key and (
        duplicate := df.groupBy(*table.key).count().filter(col("count") > 1).first()
    ):
        raise ConstraintViolation(
            f"{table.name}: {duplicate['count']} rows repeat the key {duplicate[:-1]}"
        )


def verify_values(table: Table, df: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if a value cannot be cast to its column type or a required value is missing."""
    columns = {
        name: col(name) if name in df.columns else lit(None) for name in table.columns
    }
    failure_conditions = {
        f"{table.name}.{name} is required": columns[name].isNull()
        for name in table.required
    }
    for name, data_type in table.columns.items():
        cast_failed = (
            columns[name].isNotNull() & columns[name].try_cast(data_type).isNull()
        )
        failure_conditions[f"{table.name}.{name} must be {data_type}"] = cast_failed
    counts = df.agg(*map(count_if, failure_conditions.values())).first()
    if violations := [
        f"{rule} ({count} rows)"
        for rule, count in zip(failure_conditions, counts)
        if count
    ]:
        raise ConstraintViolation("; ".join(violations))
