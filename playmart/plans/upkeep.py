"""Simulate a warehouse lifecycle to show that storage is reclaimed from overwritten and dropped tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from playmart.operators.keyed import union_all
from playmart.plans.rebuild import rebuild_catalog
from playmart.plans.reset import reset
from playmart.schema import SONG_RECORDS, SONGPLAYS, STAR_TABLES, TIME, Table, to_ddl
from playmart.scratch import materialize
from playmart.sources.tables import table_path
from playmart.warehouse.exports import copy_star, create_shallow_clone
from playmart.warehouse.maintenance import reclaim
from playmart.warehouse.store import Snapshot


def count_live_and_stored_rows(snapshot: Snapshot) -> DataFrame:
    """For each star schema table, count the rows visible in the snapshot and the rows in all its data files."""

    def count_table_rows(table: Table) -> DataFrame:
        reader = snapshot.spark.read.schema(to_ddl(table.columns))
        stored_rows = reader.parquet(
            f"{snapshot.root}/{table.name}", recursiveFileLookup=True
        )
        flags = (
            snapshot.read(table)
            .select(lit(True).alias("visible"))
            .union(stored_rows.select(lit(False)))
        )
        return flags.agg(
            lit(table.name).alias("table_name"),
            lit(table.name in snapshot.manifest.tables).alias("table_exists"),
            count_if("visible").alias("rows_visible"),
            count_if(~col("visible")).alias("rows_in_storage"),
        )

    return union_all(map(count_table_rows, STAR_TABLES))


def drop_and_reclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """On a copy of the warehouse, rebuild the catalog, drop two tables and reset, reclaiming storage after each."""
    warehouse = create_shallow_clone(spark, data_dir)
    copy_star(warehouse, data_dir)

    def reclaim_and_count(phase: str) -> DataFrame:
        reclaim(spark, warehouse.root)
        return materialize(
            count_live_and_stored_rows(warehouse.snapshot()).select(
                lit(phase).alias("phase"), "*"
            ),
            phase,
        )

    rebuild_catalog(warehouse, table_path(data_dir, SONG_RECORDS))
    counts_after_rebuild = reclaim_and_count("rebuilt")
    with warehouse.transaction() as txn:
        txn.drop(SONGPLAYS.name)
        txn.drop(TIME.name)
    counts_after_drop = reclaim_and_count("dropped")
    reset(warehouse)
    return union_all(
        [counts_after_rebuild, counts_after_drop, reclaim_and_count("reset")]
    )
