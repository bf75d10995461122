"""Expose the star schema as SQL views in the Spark catalog, excluding internal columns."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from playmart.filesystem import UniqueDirectory
from playmart.operators.keyed import union_all
from playmart.schema import STAR_TABLES, Table
from playmart.warehouse.store import Snapshot, empty_query

_NAMESPACE_COMMENT = "Views of a playmart warehouse"


def register_session_views(snapshot: Snapshot) -> None:
    """Register the five star schema tables as temporary views under their unqualified names."""
    for table in STAR_TABLES:
        snapshot.read(table).createOrReplaceTempView(table.name)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_view_query(snapshot: Snapshot, table: Table) -> str:
    """Build the view's SQL, using a glob to read all partition directories in a warehouse with one scan."""
    sources, partition_dirs = [], defaultdict(list)
    for part in snapshot.parts(table):
        if part.section:
            table_dir, *segments = snapshot.location(part).rsplit("/", 2)
            partition_dirs[table_dir].append("/".join(segments))
        else:
            sources.append((snapshot.location(part), part.dropped))
    sources += [
        (f"{table_dir}/{{{','.join(subdirs)}}}", [])
        for table_dir, subdirs in partition_dirs.items()
    ]
    scans = (
        f"SELECT {', '.join(table.columns)} FROM parquet.{_quote_identifier(path)} "
        f"WHERE NOT ({snapshot.in_sections(table, dropped)})"
        for path, dropped in sources
    )
    return " UNION ALL ".join([empty_query(table.columns), *scans])


def list_table_names(spark: SparkSession, namespace: str) -> list[str]:
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(namespace)}").collect()
    return [row.tableName for row in tables if not row.isTemporary]


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop the five views and the namespace, if they exist.

    The namespace is kept if playmart did not create it or it contains other tables or views, because Spark
    would also delete its directory.
    """
    quoted = _quote_identifier(namespace)
    if not spark.catalog.databaseExists(quoted):
        return
    for table in STAR_TABLES:
        spark.sql(f"DROP VIEW IF EXISTS {quoted}.{table.name}")
    if spark.catalog.getDatabase(
        quoted
    ).description == _NAMESPACE_COMMENT and not list_table_names(spark, namespace):
        spark.sql(f"DROP NAMESPACE {quoted} RESTRICT")


def register_namespace(snapshot: Snapshot, namespace: str) -> None:
    """Register a snapshot as persistent views in ``namespace``, visible to all sessions sharing the catalog.

    The views own no data files. Their table properties list the key and required columns.
    Call this again after a load to point the views at the new version.
    """
    spark = snapshot.spark
    quoted = _quote_identifier(namespace)
    namespace_dir = UniqueDirectory(spark, f"{snapshot.root}/_namespaces", "empty").path
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted} COMMENT '{_NAMESPACE_COMMENT}' LOCATION {_quote_literal(namespace_dir)}"
    )
    for table in STAR_TABLES:
        properties = f"'key' = '{','.join(table.key)}', 'required' = '{','.join(table.required)}'"
        query = _build_view_query(snapshot, table)
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted}.{table.name} TBLPROPERTIES ({properties}) AS {query}"
        )


def _describe_table(spark: SparkSession, namespace: str, table_name: str) -> DataFrame:
    qualified_name = f"{_quote_identifier(namespace)}.{_quote_identifier(table_name)}"
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
    df = spark.table(qualified_name)
    columns = (
        struct(
            lit(column).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            lit(column in properties.get("key", "").split(",")).alias("is_key"),
            lit(column in properties.get("required", "").split(",")).alias(
                "is_required"
            ),
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    row_count_df = df.agg(count("*").alias("row_count"))
    return row_count_df.select(
        lit(table_name).alias("table_name"), inline(array(*columns)), "row_count"
    )


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """Return catalog metadata for every column in the namespace, along with each table's row count."""
    return union_all(
        _describe_table(spark, namespace, name)
        for name in list_table_names(spark, namespace)
    )
