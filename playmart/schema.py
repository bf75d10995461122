"""Schemas for the source datasets and the five warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and the constraints that every write must satisfy.

    Tables are stored in partitions that can be read and overwritten independently. They are partitioned by the SQL
    date expression ``day`` or, if ``bucketed``, by a hash of the key. ``lineage`` columns are stored with each row
    to record its origin, but are only returned to readers on request.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    day: str | None = None
    bucketed: bool = False
    lineage: Mapping[str, str] = field(default_factory=dict)


# Log event and catalog record fields, named as in the source JSON.
EVENT_FIELDS = {
    "artist": "string",
    "auth": "string",
    "firstName": "string",
    "gender": "string",
    "itemInSession": "bigint",
    "lastName": "string",
    "length": "double",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "double",
    "sessionId": "bigint",
    "song": "string",
    "status": "bigint",
    "ts": "bigint",
    "userAgent": "string",
    "userId": "string",
}
RECORD_FIELDS = {
    "num_songs": "bigint",
    "artist_id": "string",
    "artist_latitude": "double",
    "artist_longitude": "double",
    "artist_location": "string",
    "artist_name": "string",
    "song_id": "string",
    "title": "string",
    "duration": "double",
    "year": "int",
}

# A row's position in the source files. Sorting by these columns gives arrival order, not event-time order.
SOURCE_POSITION_FIELDS = {"file_path": "string", "line_no": "bigint"}

# A typed play before catalog matching, in the field order of the transfer files.
PLAY_FIELDS = {
    "start_time": "timestamp_ntz",
    "user_id": "bigint",
    "level": "string",
    "song": "string",
    "artist": "string",
    "session_id": "string",
    "location": "string",
    "user_agent": "string",
    "length": "double",
}

SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "string",
        "location": "string",
        "user_agent": "string",
    },
    key=("songplay_id",),
    required=("songplay_id", "start_time", "user_id"),
    day="CAST(start_time AS DATE)",
    lineage=SOURCE_POSITION_FIELDS,
)
USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key=("user_id",),
    required=("user_id", "first_name", "last_name"),
    bucketed=True,
    lineage={"streamed": "boolean"},
)
SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    key=("song_id",),
    required=("song_id", "title", "artist_id", "duration"),
    bucketed=True,
    lineage={"streamed_from": "string"},
)
ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=("artist_id",),
    required=("artist_id", "name"),
    bucketed=True,
    lineage={"streamed_from": "string"},
)
TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key=("start_time",),
    required=("start_time",),
    day="CAST(start_time AS DATE)",
)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Source rows rejected during a load, with the rejection reason and raw content.
REJECTS = Table(
    "rejects",
    {
        "source": "string",
        **SOURCE_POSITION_FIELDS,
        "reason": "string",
        "content": "string",
    },
    required=("source", "reason"),
)

LOG_LINES = Table("log_lines", {**SOURCE_POSITION_FIELDS, "line": "string"})
LOG_EVENTS = Table("log_events", {**SOURCE_POSITION_FIELDS, **EVENT_FIELDS})
SONG_FILES = Table("song_files", {"file_path": "string", "content": "string"})
SONG_RECORDS = Table("song_records", {"file_path": "string", **RECORD_FIELDS})
TRANSFER_LINES = Table("transfer_lines", {**SOURCE_POSITION_FIELDS, "line": "string"})
SONGPLAY_BATCHES = Table(
    "songplay_batches",
    {"entry_no": "bigint", "batch_id": "bigint", **SONGPLAYS.columns},
)
