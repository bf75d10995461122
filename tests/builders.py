"""Builders for small test inputs. All people, songs and places in the tests are fictional."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.schema import Table, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_epoch_millis(utc_timestamp: str) -> int:
    return round(
        datetime.fromisoformat(utc_timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def _to_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]),
    )


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame using a table's schema or a ``name type, name type`` schema string."""
    columns = (
        schema.columns
        if isinstance(schema, Table)
        else dict(map(str.split, schema.split(",")))
    )
    return spark.createDataFrame(_to_arrow_table(columns, rows), to_ddl(columns))


def write_rows(path: Path, table: Table, rows: Iterable[Mapping | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.columns, rows), path)


def write_lines(path: Path, *lines: Mapping | str) -> None:
    """Write a JSON Lines file. Strings are written verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            (line if isinstance(line, str) else json.dumps(line)) + "\n"
            for line in lines
        ),
        "utf-8",
    )


def make_play(**overrides) -> dict:
    """Build a valid play event in the raw log format."""
    return {
        "page": "NextSong",
        "ts": to_epoch_millis("2025-01-06 10:00"),
        "userId": "1",
        "firstName": "Ann",
        "lastName": "Lee",
        "gender": "F",
        "level": "free",
        "sessionId": 10,
        "song": "Dawn",
        "artist": "Birch",
        "length": 200.0,
        **overrides,
    }


def record(
    song_id: str,
    title: str | None,
    duration: float,
    artist_id: str,
    artist_name: str,
    **extra
) -> dict:
    """Build a catalog record in the song file format."""
    return dict(
        song_id=song_id,
        title=title,
        duration=duration,
        artist_id=artist_id,
        artist_name=artist_name,
        **extra
    )


def with_source_position(file_path: str, events: Iterable[Mapping]) -> list[dict]:
    """Add the source file path and a sequential line number, starting at 1, to each event."""
    return [
        {**event, "file_path": file_path, "line_no": line_no}
        for line_no, event in enumerate(events, start=1)
    ]
