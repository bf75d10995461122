"""Streaming file sources.

Raw log files are parsed once, by ``ingest_log_files``, into an append-only event table. Every other log
stream reads that table through ``stream_table``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from playmart import filesystem
from playmart.schema import (
    SOURCE_POSITION_FIELDS,
    LOG_EVENTS,
    SONG_FILES,
    Table,
    to_ddl,
)
from playmart.scratch import scratch_scope
from playmart.sources.files import (
    JSON_SUFFIX,
    is_parquet_source,
    number_lines,
    scan_blocks,
    scan_whole_files,
)
from playmart.sources.json_records import BLANK, parse_log_lines
from playmart.sources.tables import table_path
from playmart.streaming.sink import start

# Process a backlog in micro-batches of about this size, so an interruption loses little work.
MAX_BYTES_PER_BATCH = 256 * 2**30


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)


def stream_table(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an append-only Parquet table as new files arrive."""
    # Spark only streams directories and globs, so use a glob to also support a single file.
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    reader = _build_stream_reader(spark, files_per_batch).schema(to_ddl(table.columns))
    return reader.parquet(f"{parent}/{{{name}}}", recursiveFileLookup=True)


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the parsed log events in ``data_dir``."""
    return stream_table(spark, table_path(data_dir, LOG_EVENTS), LOG_EVENTS)


def stream_song_files(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_path`` and ``content`` from a directory tree or Parquet table of song files."""
    if is_parquet_source(source):
        return stream_table(spark, source, SONG_FILES, files_per_batch)
    return scan_whole_files(
        _build_stream_reader(spark, files_per_batch), source, JSON_SUFFIX
    )


def ingest_log_files(
    spark: SparkSession, source: str, target: str, interval: str | None = None
) -> StreamingQuery:
    """Parse log files as they arrive under ``source`` into the event table at ``target``.

    Each micro-batch is written to a staging directory and renamed when complete. Malformed lines are
    quarantined in its ``_unreadable`` subdirectory, which readers of the table ignore.
    """

    def write_batch(blocks: DataFrame, batch_id: int) -> None:
        batch_dir = f"{target}/batch={batch_id}"
        if filesystem.exists(spark, batch_dir):
            return
        staging_dir = filesystem.UniqueDirectory(spark, target, "_draft").path
        with scratch_scope():
            lines = number_lines(parse_log_lines(blocks))
            parse_error = col("fault")
            lines.filter(parse_error.isNull()).select(
                *LOG_EVENTS.columns
            ).write.parquet(staging_dir)
            malformed_lines = lines.filter(parse_error != BLANK).select(
                *SOURCE_POSITION_FIELDS, parse_error, "line"
            )
            malformed_lines.hint("rebalance").write.parquet(
                f"{staging_dir}/_unreadable"
            )
        filesystem.rename_no_overwrite(spark, staging_dir, batch_dir)

    blocks = scan_blocks(_build_stream_reader(spark, None), source, JSON_SUFFIX)
    return start(
        blocks.writeStream.foreachBatch(write_batch), f"{target}/_checkpoint", interval
    )
