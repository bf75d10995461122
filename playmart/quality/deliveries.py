"""Data quality checks to run on source data before loading."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    lit,
    nullif,
    regexp_extract,
    shiftright,
    struct,
    when,
)

from playmart.functions.events import (
    event_digest,
    has_valid_time,
    is_play,
    is_numeric_user_id,
    parse_user_id,
)
from playmart.functions.json_text import (
    extract_raw_fields,
    parse_typed_fields,
    is_blank,
    is_infinite,
    object_entries,
    parse_string_fields,
)
from playmart.functions.nulls import all_present
from playmart.functions.times import DAY, utc_time
from playmart.operators.keyed import union_all
from playmart.operators.ordered import with_preceding_max
from playmart.quality.counting import profile_keys, aggregate_to_rows
from playmart.schema import (
    SOURCE_POSITION_FIELDS,
    ARTISTS,
    EVENT_FIELDS,
    LOG_EVENTS,
    LOG_LINES,
    RECORD_FIELDS,
    SONG_FILES,
    SONG_RECORDS,
    SONGPLAY_BATCHES,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    Table,
)
from playmart.scratch import materialize
from playmart.sources.files import is_json_file, read_files, read_lines
from playmart.sources.json_records import with_pushdown_barrier
from playmart.sources.tables import read_table, table_path
from playmart.warehouse.exports import open_star
from playmart.warehouse.store import Snapshot

# An event is late if it lags the maximum event time seen so far by more than this many milliseconds.
LATE_THRESHOLD = DAY

# Audit files in blocks of 2^14 lines, so that a large file is never sorted by a single task.
_BLOCK_BITS = 14


def count_files(df: DataFrame, text_column: str) -> DataFrame:
    """Count ``.json`` files, empty ``.json`` files, ignored files and non-blank records per directory."""
    is_json = is_json_file()
    record_count = col("records")
    return (
        df.groupBy("file_path")
        .agg(count_if(is_json & ~is_blank(col(text_column))).alias("records"))
        .groupBy(regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder"))
        .agg(
            count_if(is_json).alias("files"),
            count_if(is_json & (record_count == 0)).alias("empty_files"),
            count_if(~is_json).alias("ignored_files"),
            F.sum(record_count).alias("records"),
        )
    )


def profile_records(records: DataFrame) -> DataFrame:
    """Profile catalog records: exact distinct counts of IDs and names, and counts of missing attributes."""
    return records.agg(
        count("*").alias("records"),
        *(
            count_distinct(name).alias(f"{name}s")
            for name in ("song_id", "title", "artist_id", "artist_name")
        ),
        count_if(coalesce("year", lit(0)) == 0).alias("without_year"),
        count_if(coalesce("artist_location", lit("")) == "").alias("without_location"),
        count_if(~all_present("artist_latitude", "artist_longitude")).alias(
            "without_coordinates"
        ),
    )


def count_field_usage(lines: DataFrame) -> DataFrame:
    """Count the log lines and files that contain each top-level JSON field."""
    # Append a null-key sentinel entry to each line to get the total line count in the same pass.
    sentinel_entry = lit(None).cast("struct<key: string, value: string>")
    usage = (
        lines.filter(is_json_file())
        .select(
            "file_path",
            inline(array_append(object_entries(col("line")), sentinel_entry)),
        )
        .groupBy(col("key").alias("field"), "file_path")
        .agg(count("*").alias("lines"), count_if(col("value").isNull()).alias("nulls"))
        .groupBy("field")
        .agg(
            F.sum("lines").alias("lines_present"),
            F.sum("nulls").alias("lines_null"),
            count("*").alias("files"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
        )
    )
    usage = materialize(usage, "fields")
    total_lines = usage.agg(F.max("lines_present")).scalar()
    return usage.filter(col("field").isNotNull()).select(
        "field",
        col("field").isin(list(EVENT_FIELDS)).alias("is_known"),
        "lines_present",
        "lines_null",
        (total_lines - col("lines_present")).alias("lines_absent"),
        "files",
        "first_file",
        "last_file",
    )


def count_type_mismatches(
    df: DataFrame, text_column: str, fields: Mapping[str, str]
) -> DataFrame:
    """Count non-null JSON values and type mismatches for each numeric field and for ``userId``."""
    raw = col(text_column)
    text = col("text")
    typed = col("typed")
    numeric_fields = {
        name: data_type for name, data_type in fields.items() if data_type != "string"
    }
    mismatch_exprs = {
        name: typed[name].isNull() | is_infinite(typed[name].cast("double"))
        for name in numeric_fields
    }
    if "userId" in fields:
        user_id = coalesce(
            get(extract_raw_fields(raw, text, ["userId"]), 0), text["userId"]
        )
        mismatch_exprs["userId"] = (user_id != "") & ~is_numeric_user_id(user_id)

    parsed = (
        df.filter(is_json_file())
        .select(
            raw,
            with_pushdown_barrier(parse_string_fields(raw, mismatch_exprs)).alias(
                "text"
            ),
        )
        .filter(text.isNotNull())
        .select(
            raw,
            text,
            with_pushdown_barrier(parse_typed_fields(raw, numeric_fields)).alias(
                "typed"
            ),
        )
    )
    agg_structs = (
        struct(
            lit(name).alias("field"),
            count(text[name]).alias("values_checked"),
            count_if(text[name].isNotNull() & condition).alias("violations"),
        )
        for name, condition in mismatch_exprs.items()
    )
    return aggregate_to_rows(parsed, agg_structs)


def count_nulls(
    df: DataFrame, column_mapping: Mapping[tuple[Table, str], Column]
) -> DataFrame:
    """Count nulls in the source expression of each target column, in a single pass."""
    agg_structs = (
        struct(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("rows_checked"),
            count_if(source_expr.isNull()).alias("violations"),
        )
        for (table, column), source_expr in column_mapping.items()
    )
    return aggregate_to_rows(df, agg_structs)


def count_key_violations(
    snapshot: Snapshot, incoming_by_table: Mapping[Table, DataFrame]
) -> DataFrame:
    """For each table, count the incoming keys that are null, duplicated or already present."""
    return union_all(
        profile_keys(incoming, snapshot.read(table), table.key[0]).select(
            lit(table.name).alias("table_name"),
            col("rows").alias("rows_checked"),
            col("null_rows").alias("null_keys"),
            col("keys").alias("distinct_keys"),
            (col("rows") - col("null_rows") - col("keys")).alias("repeated_keys"),
            "stored_keys",
        )
        for table, incoming in incoming_by_table.items()
    )


def _find_late_events(events: DataFrame) -> DataFrame:
    """Find late-arriving events. Each block of lines needs only the maximum timestamp of the preceding blocks."""
    block_key = ["file_path", "block"]
    event_times = events.filter(has_valid_time()).select(
        *SOURCE_POSITION_FIELDS, "ts", shiftright("line_no", _BLOCK_BITS).alias("block")
    )
    blocks = with_preceding_max(
        event_times.groupBy(*block_key).agg(F.max("ts").alias("newest")),
        block_key,
        "newest",
        "before",
    )
    max_ts = greatest(
        "before", F.max("ts").over(Window.partitionBy(*block_key).orderBy("line_no"))
    )
    return (
        event_times.join(blocks, block_key)
        .withColumn("delay", max_ts - col("ts"))
        .filter(col("delay") > LATE_THRESHOLD)
    )


def audit_arrivals(events: DataFrame) -> DataFrame:
    """For each file, count the events that are duplicates, lack a valid timestamp, or arrive over a day late."""
    first_occurrences = events.groupBy(event_digest()).agg(
        F.min("file_path").alias("file_path")
    )
    flags = union_all(
        [
            events.select("file_path", (~has_valid_time()).alias("is_untimed")),
            first_occurrences.select("file_path", lit(True).alias("is_first")),
            _find_late_events(events).select("file_path", lit(True).alias("is_late")),
        ]
    )
    return flags.groupBy("file_path").agg(
        count("is_untimed").alias("events"),
        (count("is_untimed") - count("is_first")).alias("repeats"),
        count_if("is_untimed").alias("untimed"),
        count("is_late").alias("late"),
    )


def _union_with_source(catalog: DataFrame, logs: DataFrame) -> DataFrame:
    dfs_by_source = {"catalog": catalog, "logs": logs}
    return union_all(
        df.select(lit(name).alias("source"), "*") for name, df in dfs_by_source.items()
    )


def count_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw catalog and log files per directory."""
    return _union_with_source(
        count_files(read_table(spark, data_dir, SONG_FILES), "content"),
        count_files(read_table(spark, data_dir, LOG_LINES), "line"),
    )


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source catalog for song and artist cardinality and attribute completeness."""
    return profile_records(read_table(spark, data_dir, SONG_RECORDS))


def log_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field usage in the raw logs to detect schema drift (added or removed fields)."""
    return count_field_usage(read_lines(spark, table_path(data_dir, LOG_LINES)))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw JSON values that do not match their column's type."""
    return _union_with_source(
        count_type_mismatches(
            read_files(spark, table_path(data_dir, SONG_FILES)),
            "content",
            RECORD_FIELDS,
        ),
        count_type_mismatches(
            read_lines(spark, table_path(data_dir, LOG_LINES)), "line", EVENT_FIELDS
        ),
    )


def required_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the uncleaned source data for each required warehouse column."""
    record_mapping = {
        (SONGS, "title"): col("title"),
        (SONGS, "artist_id"): col("artist_id"),
        (SONGS, "duration"): col("duration"),
        (ARTISTS, "name"): col("artist_name"),
    }
    play_mapping = {
        (SONGPLAYS, "start_time"): col("ts"),
        (SONGPLAYS, "user_id"): nullif(col("userId"), lit("")),
        (USERS, "first_name"): col("firstName"),
        (USERS, "last_name"): col("lastName"),
    }
    records = read_table(spark, data_dir, SONG_RECORDS)
    events = read_table(spark, data_dir, LOG_EVENTS)
    return count_nulls(records, record_mapping).unionByName(
        count_nulls(events.filter(is_play()), play_mapping)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the primary key violations in the uncleaned source data that would fail a bulk load."""
    records = read_table(spark, data_dir, SONG_RECORDS)
    plays = read_table(spark, data_dir, LOG_EVENTS).filter(is_play())
    incoming_by_table = {
        SONGPLAYS: read_table(spark, data_dir, SONGPLAY_BATCHES),
        USERS: plays.select(parse_user_id().alias("user_id")),
        SONGS: records,
        ARTISTS: records,
        TIME: plays.select(
            when(has_valid_time(), utc_time(col("ts"))).alias("start_time")
        ),
    }
    return count_key_violations(open_star(spark, data_dir), incoming_by_table)


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and late-arriving events in each log file."""
    return audit_arrivals(read_table(spark, data_dir, LOG_EVENTS))
