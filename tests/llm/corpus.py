"""Small test corpora and helpers. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import connect_duckdb

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = "ka lo mi ne su ra te vo pi du sha ber ton él ña üb".split()

# Names that operators use for output or temporary columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row key tie start end bytes version segment group owner digest hits spans items place origin vector cohort "
    "fingerprint shard slot kept n_words n_tokens piece_ids part position count first page payload "
    "_key _place _cut _found _computed _number _shuffled _doc_id _version _salt _pieces _slice"
).split() + ["a.b", "a b"]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "it's 3.14, isn't it?! ^ a^b ^^ <|endoftext|> </s><s><0x41>",
    "\x00 é e\u0301 \u0301x İΣ ΑΣ. \u00a0\u2003 日本語のテキスト 😀\U0010ffff\ufffd",
    " " * 70 + "=" * 301 + "a" * 1001,
    "ab " * 400,
    "same line\nsame line\n \n \nsame line\r\nlast",
    generate_text(1, 12_000),
]

# Covers nulls, a long text, a duplicate row, and IDs that are negative, null or shared by different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 10),
    (-5, generate_text(2, 80)),
    (3, generate_text(3, 80)),
    (3, generate_text(3, 80)),
    (3, generate_text(4, 80)),
    (None, generate_text(2, 80)),
    (None, None),
    (2**40, generate_text(3, 80) + " " + generate_text(1, 3000)),
]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in rows.columns}
    )


def assert_passed_through(df: DataFrame, *overwritten_columns: str) -> None:
    """Assert that each conflicting column appears once and that exactly ``overwritten_columns`` changed."""
    assert len(set(df.columns)) == len(df.columns)
    row = df.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "extra"} == set(
        overwritten_columns
    )


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(query).fetchall()


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_rows(
    folder: Path, name: str, rows: list[tuple], **column_types: pa.DataType
) -> None:
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    pq.write_table(table, folder / f"{name}.parquet")
