"""Delimited text format for bulk transfers: no header, ``|`` as delimiter, ``'`` as quote, ``NaN`` for null."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    substr,
    when,
)

from playmart.functions.events import is_numeric_user_id
from playmart.functions.json_text import is_infinite
from playmart.schema import to_ddl
from playmart.sources.json_records import with_pushdown_barrier

NULL_TOKEN = "NaN"

_CSV_OPTIONS = {
    "sep": "|",
    "quote": "'",
    "escape": "'",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so keep them small.
_RECORDS_PER_FILE = 100_000

_QUOTED_PATTERN = r"'[^']*+(?:''[^']*+)*+'"
_NEXT_FIELD_PATTERN = rf"\G({_QUOTED_PATTERN}|(?!')[^|]*+)\|"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
)
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def _string_schema(columns: Mapping[str, str]) -> str:
    return to_ddl(dict.fromkeys(columns, "string"))


def _decode_null_token(field: Column) -> Column:
    """Convert the null token to null. Done here, not in the reader, because Spark reads empty fields as null."""
    return nullif(coalesce(field, lit("")), lit(NULL_TOKEN))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit("''"), lit("'"))
    return when(field.startswith("'"), unquoted).otherwise(field)


def _strict_cast(text: Column, data_type: str) -> Column:
    """Cast text that matches the required format, or return null. A plain cast is too permissive."""
    value = text.try_cast(data_type)
    format_checks = {
        "timestamp_ntz": text.rlike(_TIMESTAMP_PATTERN),
        "bigint": is_numeric_user_id(text),
        "double": text.rlike(_DECIMAL_PATTERN) & ~is_infinite(text.try_cast("double")),
    }
    return (
        when(format_checks[data_type], value) if data_type in format_checks else value
    )


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a DataFrame as delimited text to a new directory. Timestamps have millisecond precision."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        nullValue=NULL_TOKEN,
        emptyValue="''",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSS",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(path)


def read_delimited(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the output of ``write_delimited``. All values round-trip, except that a literal ``NaN`` becomes null."""
    raw_df = (
        spark.read.schema(_string_schema(columns))
        .options(**_CSV_OPTIONS, lineSep="\n", multiLine=True)
        .csv(path)
    )
    return raw_df.select(
        *(
            _decode_null_token(col(name)).cast(dtype).alias(name)
            for name, dtype in columns.items()
        )
    )


def split_records(files_df: DataFrame, num_fields: int) -> DataFrame:
    """Split each file's ``content`` into one ``line`` per record, with a 1-based ``line_no``.

    A record spans multiple lines only if that makes it well-formed, so an unbalanced quote corrupts just one line.
    """
    field_pattern = rf"(?:{_QUOTED_PATTERN}|(?!')[^|\r\n]*+)"
    record_pattern = rf"\G(?!\z)({field_pattern}(?:\|{field_pattern}){{{num_fields - 1}}}|[^\r\n]*+)(?:\r\n?|\n|\z)"
    df = files_df.select(
        "file_path", posexplode(regexp_extract_all("content", lit(record_pattern), 1))
    )
    return df.select(
        "file_path",
        (col("pos") + 1).cast("bigint").alias("line_no"),
        col("col").alias("line"),
    )


def parse_delimited(
    lines_df: DataFrame, columns: Mapping[str, str], required: Collection[str] = ()
) -> DataFrame:
    """Parse the record in each ``line``, adding the typed columns and a ``fault`` error code.

    ``fault`` is ``bad_quoting``, ``wrong_field_count`` or ``bad_<column>``, or null for a valid line.
    Integer columns are treated as IDs: unsigned, with up to 18 digits.
    """
    # Avoid from_csv: it accepts unclosed quotes, truncates lines at U+FFFF and fails on too many fields.
    line, fields = col("line"), col("_fields")
    split_fields = regexp_extract_all(
        concat(line, lit("|")), lit(_NEXT_FIELD_PATTERN), 1
    )
    structure_error = when(array_join(fields, "|") != line, "bad_quoting").when(
        size(fields) != len(columns), "wrong_field_count"
    )
    raw_values = {name: get("_texts", i) for i, name in enumerate(columns)}
    value_errors = (
        when(
            col(name).isNull() & (raw_values[name].isNotNull() | lit(name in required)),
            f"bad_{name}",
        )
        for name in columns
    )
    return (
        lines_df.withColumn("_fields", with_pushdown_barrier(split_fields))
        .withColumn(
            "_texts",
            array(
                *(
                    _decode_null_token(_unquote(get(fields, i)))
                    for i in range(len(columns))
                )
            ),
        )
        .withColumns(
            {
                name: _strict_cast(raw_values[name], dtype)
                for name, dtype in columns.items()
            }
        )
        .withColumn("fault", coalesce(structure_error, *value_errors))
        .drop("_fields", "_texts")
    )
