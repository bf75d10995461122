"""Validate source data and split it into accepted and rejected rows.

Raw text is parsed once and materialized to scratch storage. Every line is parsed, so filters cannot hide bad ones.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from playmart.functions.events import is_play, play_rejection_reason
from playmart.functions.nulls import all_present, first_missing_reason
from playmart.schema import EVENT_FIELDS, PLAY_FIELDS, RECORD_FIELDS, SONGPLAYS
from playmart.scratch import materialize
from playmart.sources.delimited import parse_delimited, split_records
from playmart.sources.files import (
    JSON_SUFFIX,
    is_parquet_source,
    read_files,
    read_lines,
)
from playmart.sources.json_records import (
    BLANK,
    parse_log_lines,
    parse_song_files,
    parse_song_lines,
)
from playmart.sources.listing import list_files
from playmart.star.catalog import REQUIRED_RECORD_FIELDS, filter_complete_records
from playmart.star.plays import valid_plays


@dataclass(frozen=True)
class ValidatedSource:
    """A source's ``accepted`` rows, ``rejected`` rows (in the rejects table schema) and input ``files``.

    For a directory source, ``files`` comes from the directory listing, so it includes files that yield no rows.
    """

    accepted: DataFrame
    rejected: DataFrame
    files: DataFrame


def _build_validated_source(
    source: str, df: DataFrame, accepted: DataFrame, reason: Column, content: Column
) -> ValidatedSource:
    """Build a ``ValidatedSource``, rejecting the rows of ``df`` where ``reason`` is not null."""
    line_no = (
        col("line_no")
        if "line_no" in df.columns
        else lit(None).cast("bigint").alias("line_no")
    )
    rejected = df.filter(reason.isNotNull()).select(
        lit(source).alias("source"),
        "file_path",
        line_no,
        reason.alias("reason"),
        content.alias("content"),
    )
    return ValidatedSource(accepted, rejected, df.select("file_path").distinct())


def _with_validation_errors(
    parsed: DataFrame, text_column: str, *extra_errors: Column
) -> DataFrame:
    """Set ``fault`` to each row's first validation error, and keep the raw text only for invalid rows."""
    checked = parsed.withColumn("fault", coalesce("fault", *extra_errors))
    return checked.withColumn(
        text_column, when(col("fault").isNotNull(), col(text_column))
    )


def _filter_valid_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(col("fault").isNull())


def check_log_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines and set ``fault`` to each line's first error: not_json, wrong_type, bad_time or bad_user.

    Blank lines are not errors; their page is null.
    """
    parsed = parse_log_lines(lines).withColumn(
        "fault", nullif(col("fault"), lit(BLANK))
    )
    return _with_validation_errors(parsed, "line", play_rejection_reason())


def _check_song_lines(lines: DataFrame) -> DataFrame:
    return _with_validation_errors(
        parse_song_lines(lines), "line", first_missing_reason(*REQUIRED_RECORD_FIELDS)
    )


def _check_transfer_lines(lines: DataFrame) -> DataFrame:
    return _with_validation_errors(
        parse_delimited(lines, PLAY_FIELDS, required=("start_time", "user_id")), "line"
    )


def validate_song_records(records: DataFrame) -> ValidatedSource:
    """Accept parsed records that have all required song and artist fields."""
    reason = first_missing_reason(*REQUIRED_RECORD_FIELDS)
    content = to_json(struct(*RECORD_FIELDS))
    return _build_validated_source(
        "catalog", records, filter_complete_records(records), reason, content
    )


def validate_song_files(files: DataFrame) -> ValidatedSource:
    """Accept ``.json`` files that parse successfully and have all required fields."""
    checked = _with_validation_errors(
        parse_song_files(files),
        "content",
        first_missing_reason(*REQUIRED_RECORD_FIELDS),
    )
    checked = materialize(checked, "catalog")
    records = _filter_valid_rows(checked).select("file_path", *RECORD_FIELDS)
    return _build_validated_source(
        "catalog", checked, records, col("fault"), col("content")
    )


def validate_log_events(events: DataFrame) -> ValidatedSource:
    """Accept plays with a valid timestamp and user. Non-play events are neither accepted nor rejected."""
    return _build_validated_source(
        "logs",
        events,
        valid_plays(events),
        play_rejection_reason(),
        to_json(struct(*EVENT_FIELDS)),
    )


def validate_facts(facts: DataFrame) -> ValidatedSource:
    """Accept prebuilt fact rows that have an ID, a timestamp and a user. Each batch is treated as a file."""
    with_lineage = facts.withColumns(
        {"file_path": concat(lit("batch "), "batch_id"), "line_no": col("entry_no")}
    )
    reason = first_missing_reason(*SONGPLAYS.required)
    content = to_json(struct(*SONGPLAYS.columns))
    return _build_validated_source(
        "facts",
        with_lineage,
        facts.filter(all_present(*SONGPLAYS.required)),
        reason,
        content,
    )


def _list_source_files(
    spark: SparkSession, source: str, suffix: str
) -> DataFrame | None:
    return None if is_parquet_source(source) else list_files(spark, source, suffix)


def _with_file_listing(
    validated: ValidatedSource, listing: DataFrame | None
) -> ValidatedSource:
    return (
        validated
        if listing is None
        else replace(validated, files=listing.select("file_path"))
    )


def _split_checked_lines(
    name: str, checked: DataFrame, listing: DataFrame | None
) -> ValidatedSource:
    """Split lines into accepted and rejected, materializing first so they are parsed and numbered only once."""
    checked = materialize(checked, name)
    return _with_file_listing(
        _build_validated_source(
            name, checked, _filter_valid_rows(checked), col("fault"), col("line")
        ),
        listing,
    )


def read_catalog_source(
    spark: SparkSession, source: str, *, by_line: bool = False
) -> ValidatedSource:
    """Read and validate a directory tree of song files, or a ``.parquet`` table of raw files or parsed records.

    Each file is one record; with ``by_line``, each non-blank line is one record.
    """
    listing = _list_source_files(spark, source, JSON_SUFFIX)
    if by_line:
        checked = read_lines(spark, source, JSON_SUFFIX, _check_song_lines, listing)
        return _split_checked_lines(
            "catalog", checked.filter(~col("fault").eqNullSafe(BLANK)), listing
        )
    if (
        is_parquet_source(source)
        and "content" not in (records := spark.read.parquet(source)).columns
    ):
        return validate_song_records(records)
    return _with_file_listing(
        validate_song_files(read_files(spark, source, JSON_SUFFIX, listing)), listing
    )


def read_log_source(spark: SparkSession, source: str) -> ValidatedSource:
    """Read and validate a directory tree of log files, or a ``.parquet`` table of raw lines or parsed events."""
    if (
        is_parquet_source(source)
        and "line" not in (events := spark.read.parquet(source)).columns
    ):
        return validate_log_events(events)
    listing = _list_source_files(spark, source, JSON_SUFFIX)
    checked = read_lines(spark, source, JSON_SUFFIX, check_log_lines, listing)
    if listing is not None:
        checked = checked.filter(is_play() | col("fault").isNotNull())
    validated = _split_checked_lines("logs", checked, listing)
    return replace(validated, accepted=valid_plays(validated.accepted))


def read_transfer_source(
    spark: SparkSession, source: str, *, by_line: bool = False
) -> ValidatedSource:
    """Read and validate a directory of delimited play files, or a ``.parquet`` table of their lines.

    Quoted values in files may contain newlines, so each file is read in full by a single task. For files too
    large for that, ``by_line`` treats each line as a record.
    """
    listing = _list_source_files(spark, source, "")
    if by_line or listing is None:
        checked = read_lines(
            spark, source, parse=_check_transfer_lines, listing=listing
        )
    else:
        checked = _check_transfer_lines(
            split_records(read_files(spark, source, listing=listing), len(PLAY_FIELDS))
        )
    return _split_checked_lines("transfer", checked, listing)
