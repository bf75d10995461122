"""Test that merging a batch of mostly new plays does not shuffle them for deduplication."""

import pytest

from playmart.plans.incremental import merge_logs
from playmart.schema import LOG_EVENTS
from tests.builders import with_source_position, make_play, write_rows
from tests.plans import count_shuffled_rows_with_column


@pytest.mark.usefixtures("small_broadcasts")
def test_merge_shuffles_new_plays_once_and_is_idempotent(warehouse, tmp_path, written):
    log_path = tmp_path / "log_events.parquet"
    write_rows(
        log_path,
        LOG_EVENTS,
        with_source_position(
            "a.json", [make_play(sessionId=session) for session in [*range(3000), 5, 6]]
        ),
    )
    assert merge_logs(warehouse, str(log_path)).written["songplays"] == 3000
    assert count_shuffled_rows_with_column("user_agent", written) <= 3004
    assert merge_logs(warehouse, str(log_path)).written == {
        "songplays": 0,
        "time": 0,
        "users": 0,
    }
