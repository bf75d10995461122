"""Read text files recursively, tracking each row's source position."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from playmart.schema import SOURCE_POSITION_FIELDS, LOG_LINES, SONG_FILES, Table, to_ddl
from playmart.scratch import materialize
from playmart.session import estimated_bytes
from playmart.sources.listing import list_files, with_hidden_files

JSON_SUFFIX = ".json"

# Compressed sizes: the minimum that justifies a task, and the size per core at which the scan needs no repartition.
_MIN_BYTES_PER_TASK = 2**18
_TARGET_BYTES_PER_CORE = 2**23

Reader = DataFrameReader | DataStreamReader
Parser = Callable[[DataFrame], DataFrame]


def is_json_file() -> Column:
    return col("file_path").endswith(JSON_SUFFIX)


def _file_path() -> Column:
    """Return the decoded file path. Spark reports it percent-encoded, which sorts differently."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
        "file_path"
    )


def scan_whole_files(reader: Reader, root: str, suffix: str = "") -> DataFrame:
    """Recursively read each file's ``file_path`` and ``content``. Spark packs multiple files into one task.

    As with all Spark file sources, empty files produce no rows and names starting with ``_`` or ``.`` are skipped.
    This suits streaming, where producers use such names for in-progress files; ``read_files`` includes hidden files.
    """
    files_df = reader.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    return files_df.select(_file_path(), col("value").alias("content"))


def scan_blocks(reader: Reader, root: str, suffix: str = "") -> DataFrame:
    """Return ``file_path``, ``block`` and ``line`` for each line. Large files are split into multiple blocks."""
    lines_df = reader.text(root, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
    return lines_df.select(
        _file_path(),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def number_lines(blocks_df: DataFrame) -> DataFrame:
    """Materialize raw or parsed ``scan_blocks`` output and replace ``block`` with ``line_no``.

    The input must not be filtered or shuffled: lines are numbered within each block, then offset by the
    cumulative line count of the file's preceding blocks.
    """
    block_keys = ["file_path", "block"]
    indexed_df = materialize(
        blocks_df.withColumn("_place", monotonically_increasing_id()), "lines"
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets_df = (
        indexed_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("_place").alias("last_place"))
        .select(*block_keys, (cumulative_lines - col("last_place")).alias("_shift"))
    )
    return indexed_df.join(materialize(offsets_df, "blocks"), block_keys).select(
        "file_path",
        (col("_place") + col("_shift")).alias("line_no"),
        *blocks_df.drop(*block_keys).columns,
    )


def is_parquet_source(source: str) -> bool:
    """Return whether the source is a Parquet landing table rather than a directory of raw files."""
    return source.rstrip("/").endswith(".parquet")


def _read_raw_text_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read a table of raw text, repartitioning it if the scan alone would leave cores idle during parsing."""
    df = spark.read.schema(to_ddl(table.columns)).parquet(source)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= num_cores * _TARGET_BYTES_PER_CORE:
        return df
    return df.repartition(
        num_partitions,
        *(name for name in SOURCE_POSITION_FIELDS if name in table.columns),
    )


def read_files(
    spark: SparkSession, source: str, suffix: str = "", listing: DataFrame | None = None
) -> DataFrame:
    """Read one row per file from a directory tree or its Parquet landing table.

    Pass an existing ``listing`` to avoid listing the directory again.
    """
    if is_parquet_source(source):
        return _read_raw_text_table(spark, source, SONG_FILES)
    return with_hidden_files(
        scan_whole_files(spark.read, source, suffix),
        listing or list_files(spark, source, suffix),
    )


def read_lines(
    spark: SparkSession,
    source: str,
    suffix: str = "",
    parse: Parser = lambda df: df,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read one numbered row per line from a directory tree or its Parquet landing table.

    ``parse`` adds columns to the lines. It runs before line numbering to avoid materializing the raw text first.
    Numbering requires a join, so materialize the result if it is reused.
    """
    if is_parquet_source(source):
        return parse(_read_raw_text_table(spark, source, LOG_LINES))
    blocks_df = with_hidden_files(
        scan_blocks(spark.read, source, suffix),
        listing or list_files(spark, source, suffix),
    )
    return number_lines(parse(blocks_df))
