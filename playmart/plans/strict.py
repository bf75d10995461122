"""All-or-nothing loads that accept or reject each file or batch as a unit.

All files or batches are validated in one pass and the valid ones are committed together, so the number of
Spark jobs does not grow with the number of files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from playmart.functions.nulls import all_present
from playmart.operators.joins import skew_join
from playmart.operators.keyed import union_all
from playmart.operators.ordered import with_sequential_id
from playmart.plans.rebuild import build_log_table_writes
from playmart.plans.reporting import loading, write_validated_source
from playmart.plans.screening import ValidatedSource, read_log_source
from playmart.schema import (
    ARTISTS,
    LOG_LINES,
    SONGPLAY_BATCHES,
    SONGPLAYS,
    SONGS,
    Table,
)
from playmart.scratch import materialize
from playmart.sources.json_records import NOT_JSON, WRONG_TYPE
from playmart.sources.tables import read_table, table_path
from playmart.warehouse.constraints import (
    ConstraintViolation,
    conform_to_schema,
    verify_unique_key,
    verify_values,
)
from playmart.warehouse.exports import create_shallow_clone
from playmart.warehouse.store import Warehouse

# Per-file and per-batch status of the latest strict load, committed in the same transaction as its data.
LOG_FILE_STATUS = Table(
    "log_file_verdicts",
    {
        "file_path": "string",
        "status": "string",
        "bad_lines": "bigint",
        "plays": "bigint",
        "bad_plays": "bigint",
    },
)
FACT_BATCH_STATUS = Table(
    "fact_batch_verdicts",
    {
        "batch_id": "bigint",
        "status": "string",
        "rows_offered": "bigint",
        "incomplete_rows": "bigint",
        "stored_key_rows": "bigint",
        "repeated_key_rows": "bigint",
        "rows_appended": "bigint",
    },
)


def assess_log_files(validated: ValidatedSource) -> DataFrame:
    """Count plays and validation errors per file. Any error marks the file as ``rolled_back``."""
    outcomes = union_all(
        [
            validated.files,
            validated.accepted.select("file_path", lit("accepted").alias("outcome")),
            validated.rejected.select("file_path", col("reason").alias("outcome")),
        ]
    )
    is_malformed = col("outcome").isin(NOT_JSON, WRONG_TYPE)
    counts = outcomes.groupBy("file_path").agg(
        count_if(is_malformed).alias("bad_lines"),
        count_if(~is_malformed).alias("plays"),
        count_if(~is_malformed & (col("outcome") != "accepted")).alias("bad_plays"),
    )
    is_valid = col("bad_lines") + col("bad_plays") == 0
    return counts.withColumn(
        "status", when(is_valid, "committed").otherwise("rolled_back")
    )


def load_valid_files(warehouse: Warehouse, source: str) -> DataFrame:
    """Rebuild time, users and songplays from the log files that have no validation errors.

    Returns each file's status and the number of facts loaded from it. Invalid lines are written
    to the rejects table.
    """
    with loading(warehouse, "logs") as txn:
        validated = read_log_source(warehouse.spark, source)
        txn.replace(LOG_FILE_STATUS, assess_log_files(validated))
        rejected_files = (
            txn.read(LOG_FILE_STATUS)
            .filter(col("status") == "rolled_back")
            .select("file_path")
        )
        plays = skew_join(
            validated.accepted, rejected_files, ["file_path"], "left_anti"
        )
        write_validated_source(
            txn, "logs", validated, build_log_table_writes(txn, plays)
        )

    snapshot = warehouse.snapshot()
    fact_counts = (
        snapshot.read(SONGPLAYS, lineage=True)
        .groupBy("file_path")
        .agg(count("*").alias("facts_stored"))
    )
    return (
        snapshot.read(LOG_FILE_STATUS)
        .join(fact_counts, "file_path", "left")
        .fillna({"facts_stored": 0})
    )


def assess_fact_batches(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each batch's status and its counts of rows with missing required values, existing IDs or duplicate IDs."""
    id_counts = (
        incoming.filter(all_present("songplay_id")).groupBy("songplay_id").count()
    )
    key_conflicts = (
        id_counts.join(
            existing.select("songplay_id", lit(True).alias("is_stored")),
            "songplay_id",
            "left",
        )
        .select("songplay_id", "is_stored", (col("count") > 1).alias("is_repeated"))
        .filter(col("is_stored") | col("is_repeated"))
    )
    batch_rows = incoming.select("entry_no", "batch_id", *SONGPLAYS.required)
    counts = (
        skew_join(
            batch_rows, materialize(key_conflicts, "clashes"), SONGPLAYS.key, "left"
        )
        .groupBy("batch_id")
        .agg(
            count("*").alias("rows_offered"),
            count_if(~all_present(*SONGPLAYS.required)).alias("incomplete_rows"),
            count_if("is_stored").alias("stored_key_rows"),
            count_if("is_repeated").alias("repeated_key_rows"),
        )
    )
    is_valid = (
        col("incomplete_rows") + col("stored_key_rows") + col("repeated_key_rows") == 0
    )
    return counts.withColumns(
        {
            "status": when(is_valid, "appended").otherwise("refused"),
            "rows_appended": when(is_valid, col("rows_offered")).otherwise(0),
        }
    )


def append_valid_batches(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Append the batches of prebuilt facts that satisfy all constraints, and return every batch's status."""
    with loading(warehouse, "facts") as txn:
        txn.replace(
            FACT_BATCH_STATUS, assess_fact_batches(incoming, txn.read(SONGPLAYS))
        )
        rejected_batches = (
            txn.read(FACT_BATCH_STATUS)
            .filter(col("status") == "refused")
            .select("batch_id")
        )
        txn.append(
            SONGPLAYS, skew_join(incoming, rejected_batches, ["batch_id"], "left_anti")
        )
    return warehouse.snapshot().read(FACT_BATCH_STATUS)


def bulk_append(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    columns: Sequence[str] | None = None,
) -> int:
    """Atomically append ``df`` to a table and return the appended row count, or raise and append nothing.

    Input columns map by position to ``columns`` (default: all table columns). Omitted columns are null, except
    ``songplay_id``, which is generated. Types, required values and keys are validated before any write.
    """
    target_columns = list(columns or table.columns)
    if unknown_columns := [
        name for name in target_columns if name not in table.columns
    ]:
        raise ValueError(f"{table.name} has no column {', '.join(unknown_columns)}")
    with loading(warehouse, table.name) as txn:
        df = df.toDF(*target_columns)
        generate_ids = table is SONGPLAYS and "songplay_id" not in target_columns
        if generate_ids:
            df = with_sequential_id(df, "songplay_id", txn.last_id(table))
        else:
            df = materialize(df, "offered")
        verify_values(table, df)
        if table.key and not generate_ids:
            keys = conform_to_schema(table, df).select(*table.key)
            verify_unique_key(table, keys)
            if existing_key := keys.join(
                txn.read(table), list(table.key), "left_semi"
            ).first():
                raise ConstraintViolation(
                    f"{table.name} already has the key {existing_key.asDict()}"
                )
        return txn.append(table, df, distinct_keys=True).rows


def load_logs_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the error-free raw log files using the existing catalog, and return each file's status."""
    return load_valid_files(
        create_shallow_clone(spark, data_dir, SONGS, ARTISTS),
        table_path(data_dir, LOG_LINES),
    )


def bulk_append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid batches to a shallow clone of the fact table, and return each batch's status."""
    incoming = read_table(spark, data_dir, SONGPLAY_BATCHES)
    return append_valid_batches(
        create_shallow_clone(spark, data_dir, SONGPLAYS), incoming
    )
