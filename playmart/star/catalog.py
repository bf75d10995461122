"""The songs and artists dimensions. A catalog record describes one song and its artist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.nulls import all_present
from playmart.operators.joins import skew_join
from playmart.operators.keyed import first_per_key, last_per_key
from playmart.schema import SOURCE_POSITION_FIELDS, ARTISTS, SONG_RECORDS, SONGS, Table
from playmart.sources.tables import read_table
from playmart.warehouse.exports import open_star

REQUIRED_RECORD_FIELDS = ("song_id", "title", "duration", "artist_id", "artist_name")


def filter_complete_records(records_df: DataFrame) -> DataFrame:
    """Keep records that have all fields required by the songs and artists dimensions."""
    return records_df.filter(all_present(*REQUIRED_RECORD_FIELDS))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed catalog from a data directory, dropping incomplete records."""
    return filter_complete_records(read_table(spark, data_dir, SONG_RECORDS))


def _source_order_columns(records_df: DataFrame) -> list[str]:
    """Return the columns that define arrival order: file path and, for multi-record files, line number."""
    return [name for name in SOURCE_POSITION_FIELDS if name in records_df.columns]


def select_dimension_rows(records_df: DataFrame, table: Table) -> DataFrame:
    """Project records onto the ``SONGS`` or ``ARTISTS`` columns, keeping their source position."""
    column_mapping = {
        f"artist_{name}": name for name in ARTISTS.columns if name != "artist_id"
    }
    return records_df.withColumnsRenamed(column_mapping).select(
        *table.columns, *_source_order_columns(records_df)
    )


def get_first_dimension_rows(records_df: DataFrame, table: Table) -> DataFrame:
    """Return the first dimension row per key in arrival order, with its source position. Used for inserts."""
    return first_per_key(
        select_dimension_rows(records_df, table),
        table.key,
        _source_order_columns(records_df),
    )


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate by song, keeping all columns of the last record in arrival order. Used for rebuilds."""
    return last_per_key(records_df, SONGS.key, _source_order_columns(records_df))


def get_latest_songs(records_df: DataFrame) -> DataFrame:
    return get_latest_records(select_dimension_rows(records_df, SONGS)).select(
        *SONGS.columns
    )


def get_latest_artists(latest_df: DataFrame) -> DataFrame:
    """Return each artist's last row among the latest song records. Artists only in superseded records are omitted."""
    return last_per_key(
        select_dimension_rows(latest_df, ARTISTS),
        ARTISTS.key,
        _source_order_columns(latest_df),
    )


def with_artist_name(
    songs_df: DataFrame, artists_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join songs to artists on ``artist_id`` to add ``artist_name``."""
    return skew_join(
        songs_df,
        artists_df.select("artist_id", col("name").alias("artist_name")),
        ["artist_id"],
        how,
    )


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songs dimension from the latest catalog record for each song."""
    return get_latest_songs(read_records(spark, data_dir))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artists dimension by keeping the latest catalog record per song, then per artist."""
    return get_latest_artists(get_latest_records(read_records(spark, data_dir))).select(
        *ARTISTS.columns
    )


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's songs with their artist names: all candidates for an exact-match lookup."""
    star = open_star(spark, data_dir)
    return with_artist_name(star.read(SONGS), star.read(ARTISTS))
