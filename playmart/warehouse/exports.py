"""Open a star schema exported as plain Parquet tables named ``stored_<table>.parquet``."""

from functools import partial

from pyspark.sql import SparkSession

from playmart.schema import STAR_TABLES, Table
from playmart.scratch import scratch_path
from playmart.session import run_concurrently
from playmart.warehouse.manifest import Manifest, Part, StoredTable
from playmart.warehouse.store import Snapshot, Warehouse


def open_star(spark: SparkSession, location: str) -> Snapshot:
    """Return a snapshot of the five star schema tables from a warehouse or an export directory."""
    warehouse = Warehouse(spark, location)
    if version := warehouse.version():
        return warehouse.snapshot(version)
    tables = {
        table.name: StoredTable.of(
            table, Part(f"{warehouse.root}/stored_{table.name}.parquet", adopted=True)
        )
        for table in STAR_TABLES
    }
    return Snapshot(spark, warehouse.root, Manifest(tables=tables))


def copy_star(warehouse: Warehouse, location: str) -> None:
    """Copy the star schema tables at ``location`` into warehouse storage, validating and partitioning them."""
    source = open_star(warehouse.spark, location)
    with warehouse.transaction() as change:
        writes = {
            table: partial(change.replace, table, source.read(table, lineage=True))
            for table in STAR_TABLES
        }
        run_concurrently(warehouse.spark, writes)


def create_shallow_clone(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse initialized with the given star schema tables from ``data_dir``.

    The clone references the source files without copying or modifying them.
    """
    source = open_star(spark, data_dir)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    with warehouse.transaction() as change:
        for table in tables:
            change.adopt(table, source)
    return warehouse
