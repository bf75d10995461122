"""Test that deduplication keeps the first row per new key without shuffling rows with unique keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from playmart.plans.incremental import append_new_plays
from playmart.schema import ARTISTS, LOG_EVENTS, SONGPLAYS, SONGS
from tests.builders import with_source_position, to_epoch_millis, make_play, write_rows
from tests.compare import assert_rows
from tests.plans import count_shuffled_rows_with_column

pytestmark = pytest.mark.usefixtures("small_broadcasts")

APPENDED_ROWS = [
    (None, "free"),
    *((str(session), "free") for session in range(1, 1000)),
]


@pytest.fixture
def delivery_dir(tmp_path) -> str:
    """Return a data directory whose log has 1,000 new plays, two duplicates and one already stored play."""
    events = [make_play(sessionId=session) for session in [*range(1000), None]]
    events += [
        make_play(sessionId=5, level="paid"),
        make_play(sessionId=None, level="paid"),
    ]
    existing_fact = {
        "songplay_id": 9,
        "start_time": to_epoch_millis("2025-01-06 10:00") * 1000,
        "user_id": 1,
        "session_id": "0",
    }
    write_rows(
        tmp_path / "log_events.parquet",
        LOG_EVENTS,
        with_source_position("a.json", events),
    )
    for table, rows in {SONGPLAYS: [existing_fact], SONGS: [], ARTISTS: []}.items():
        write_rows(tmp_path / f"stored_{table.name}.parquet", table, rows)
    return str(tmp_path)


def test_unique_plays_are_shuffled_only_to_partition_by_day(
    spark, delivery_dir, written
):
    assert_rows(
        append_new_plays(spark, delivery_dir).select("session_id", "level"),
        APPENDED_ROWS,
    )
    assert (
        count_shuffled_rows_with_column("user_agent", written) <= len(APPENDED_ROWS) + 6
    )


def test_hash_collisions_do_not_drop_distinct_plays(spark, delivery_dir, monkeypatch):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: pmod(xxhash64(*columns), lit(700))
    )
    assert_rows(
        append_new_plays(spark, delivery_dir).select("session_id", "level"),
        APPENDED_ROWS,
    )
