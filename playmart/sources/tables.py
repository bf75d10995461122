"""Read source datasets from Parquet landing tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import Table, to_ddl


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a landing table with its declared schema to avoid a schema inference pass."""
    return spark.read.schema(to_ddl(table.columns)).parquet(table_path(data_dir, table))
