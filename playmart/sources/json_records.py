"""Parse catalog files and log lines into typed columns."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, get, when

from playmart.functions.json_text import (
    extract_raw_fields,
    is_blank,
    is_infinite,
    is_single_value,
    parse_with_sentinel,
    get_parsed_value,
    parse_string_fields,
)
from playmart.schema import EVENT_FIELDS, RECORD_FIELDS
from playmart.sources.files import is_json_file

# Error codes for text that cannot be parsed into a record or event.
BLANK = "blank"
NOT_JSON = "not_json"
WRONG_TYPE = "wrong_type"


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse a parsed value instead of parsing it again."""
    return explode(array(expr))


def _parse(df: DataFrame, text_column: str, fields: Mapping[str, str]) -> DataFrame:
    """Add the parsed fields and a ``fault`` code, which is null for a single object whose numbers fit their types.

    Missing fields are null, unknown fields are ignored, and string fields accept any value. Field values are
    undefined for invalid rows. Only those rows are parsed a second time, to classify the error.
    """
    text = col(text_column)
    parsed = col("_sealed")
    overflow_checks = (
        is_infinite(col("_record")[name])
        for name, dtype in fields.items()
        if dtype == "double"
    )
    error_code = when(
        reduce(or_, overflow_checks, ~is_single_value(text, parsed)),
        when(is_blank(text), BLANK)
        .when(parse_string_fields(text, fields).isNull(), NOT_JSON)
        .otherwise(WRONG_TYPE),
    )
    values = {name: col("_record")[name] for name in fields}
    string_fields = [name for name, dtype in fields.items() if dtype == "string"]
    values |= {
        name: coalesce(get("_written", i), values[name])
        for i, name in enumerate(string_fields)
    }
    return (
        df.filter(is_json_file())
        .withColumn("_sealed", with_pushdown_barrier(parse_with_sentinel(text, fields)))
        .withColumn("_record", get_parsed_value(parsed))
        .withColumn(
            "_written",
            with_pushdown_barrier(
                extract_raw_fields(text, col("_record"), string_fields)
            ),
        )
        .select(
            *df.columns,
            *(value.alias(name) for name, value in values.items()),
            error_code.alias("fault")
        )
    )


def parse_song_files(files_df: DataFrame) -> DataFrame:
    """Parse each ``.json`` file, adding the catalog record fields and ``fault``."""
    return _parse(files_df, "content", RECORD_FIELDS)


def parse_song_lines(lines: DataFrame) -> DataFrame:
    """Parse each line of a newline-delimited ``.json`` file, adding the catalog record fields and ``fault``."""
    return _parse(lines, "line", RECORD_FIELDS)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each line of a ``.json`` file, adding the event fields and ``fault``."""
    return _parse(lines, "line", EVENT_FIELDS)
