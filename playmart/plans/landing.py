"""Ingest directories of raw files into Parquet tables, so that downstream jobs need not list or parse them again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.events import EVENT_COLUMN_NAMES
from playmart.plans.screening import check_log_lines
from playmart.schema import (
    SOURCE_POSITION_FIELDS,
    LOG_EVENTS,
    LOG_LINES,
    SONG_FILES,
    SONG_RECORDS,
)
from playmart.scratch import scratch_path, scratch_scope, write_table
from playmart.sources.files import JSON_SUFFIX, read_files, read_lines
from playmart.sources.json_records import parse_log_lines, parse_song_files
from playmart.sources.tables import table_path


def land_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the raw content of every file at ``source``, regardless of name, to a new table for validation."""
    return write_table(read_files(spark, source).hint("rebalance"), target)


def land_lines(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the raw lines of every file at ``source``, with line numbers, to a new table for validation."""
    with scratch_scope():
        return write_table(read_lines(spark, source), target)


def land_song_records(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Compact the valid song files at ``source`` into a new table, keeping duplicates and nulls."""
    valid_records = parse_song_files(read_files(spark, source, JSON_SUFFIX)).filter(
        col("fault").isNull()
    )
    return write_table(
        valid_records.select(*SONG_RECORDS.columns).hint("rebalance"), target
    )


def land_log_events(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the valid log lines at ``source`` to a new table, each with its file and line number."""
    with scratch_scope():
        valid_events = read_lines(spark, source, JSON_SUFFIX, parse_log_lines).filter(
            col("fault").isNull()
        )
        return write_table(valid_events.select(*LOG_EVENTS.columns), target)


def quarantine(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the log lines at ``source`` that would fail a load to a new table, with the rejection reason."""
    with scratch_scope():
        invalid_lines = read_lines(spark, source, JSON_SUFFIX, check_log_lines).filter(
            col("fault").isNotNull()
        )
        return write_table(
            invalid_lines.select(
                *SOURCE_POSITION_FIELDS, col("fault").alias("reason"), "line"
            ).hint("rebalance"),
            target,
        )


def scan_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw song files into one typed table, and return it."""
    return land_song_records(
        spark, table_path(data_dir, SONG_FILES), scratch_path(spark, "records")
    )


def scan_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log lines into one typed table, and return it with warehouse-style column names."""
    events = land_log_events(
        spark, table_path(data_dir, LOG_LINES), scratch_path(spark, "events")
    )
    return events.withColumnsRenamed(EVENT_COLUMN_NAMES)


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw log lines that must be fixed and resubmitted."""
    return quarantine(
        spark, table_path(data_dir, LOG_LINES), scratch_path(spark, "quarantine")
    )
