"""Row counts and table previews for a loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)

from playmart.functions.nulls import all_present
from playmart.functions.times import format_timestamp_millis
from playmart.operators.keyed import union_all
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS, Table
from playmart.warehouse.exports import open_star
from playmart.warehouse.store import Snapshot


def count_rows(star: Snapshot) -> DataFrame:
    return union_all(
        star.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in STAR_TABLES
    )


def preview_table(star: Snapshot, table: Table, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in key order, as JSON so that every table has the same output schema."""
    (key,) = table.key
    row = col("row")
    key_text = (
        format_timestamp_millis(row[key])
        if table.columns[key] == "timestamp_ntz"
        else row[key].cast("string")
    )
    sorted_rows = sort_array(collect_list(struct(key, struct("*").alias("row"))))["row"]
    return (
        star.read(table)
        .orderBy(key)
        .limit(limit)
        .agg(sorted_rows.alias("rows"))
        .select(posexplode("rows").alias("index", "row"))
        .select(
            lit(table.name).alias("table_name"),
            (col("index") + 1).alias("position"),
            key_text.alias("key_value"),
            to_json(row, {"ignoreNullFields": "false"}).alias("row_json"),
        )
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five star schema tables."""
    return count_rows(open_star(spark, data_dir))


def dimension_preview(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Preview the first rows of each dimension table in key order."""
    star = open_star(spark, data_dir)
    return union_all(
        preview_table(star, table, limit) for table in (USERS, SONGS, ARTISTS, TIME)
    )


def resolved_plays_preview(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Preview the first fact rows with both a song and an artist id, as a sanity check on catalog matching."""
    facts = open_star(spark, data_dir).read(SONGPLAYS)
    return (
        facts.filter(all_present("song_id", "artist_id"))
        .orderBy("songplay_id")
        .limit(limit)
    )
