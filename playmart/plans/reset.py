"""Reset a warehouse to an empty star schema."""

import logging

from pyspark.sql import DataFrame, SparkSession

from playmart.reports.overview import count_rows
from playmart.schema import STAR_TABLES
from playmart.warehouse.exports import create_shallow_clone
from playmart.warehouse.namespace import (
    describe_namespace,
    drop_namespace,
    register_namespace,
)
from playmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

SCRATCH_NAMESPACE = "playmart_scratch"


def reset(warehouse: Warehouse, namespace: str | None = None) -> None:
    """Drop all tables and create the five empty star schema tables. The warehouse need not exist yet.

    Load and stream progress is cleared. If given, ``namespace`` is also dropped and recreated in the Spark catalog.
    """
    with warehouse.transaction() as txn:
        for name in list(txn.manifest.tables):
            txn.drop(name)
        txn.manifest.notes.clear()
        for table in STAR_TABLES:
            txn.create(table)
    if namespace:
        drop_namespace(warehouse.spark, namespace)
        register_namespace(warehouse.snapshot(), namespace)


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a shallow clone of the warehouse, and return the resulting columns, keys and table sizes."""
    warehouse = create_shallow_clone(spark, data_dir, *STAR_TABLES)
    register_namespace(warehouse.snapshot(), SCRATCH_NAMESPACE)
    log.info(
        "The reset discards these rows: %s",
        dict(count_rows(warehouse.snapshot()).collect()),
    )
    reset(warehouse, SCRATCH_NAMESPACE)
    return describe_namespace(spark, SCRATCH_NAMESPACE)
