"""Test that streaming results are independent of micro-batch boundaries, arrival order and failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart.plans import merge
from playmart.plans.reset import reset
from playmart.schema import (
    ARTISTS,
    LOG_EVENTS,
    REJECTS,
    SONG_FILES,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    Table,
)
from playmart.star.catalog import with_artist_name
from playmart.streaming import dedup, live, loads, sink
from playmart.streaming.arrivals import (
    ingest_log_files,
    stream_events,
    stream_song_files,
    stream_table,
)
from playmart.warehouse.exports import create_shallow_clone
from playmart.warehouse.store import Snapshot, Transaction
from tests.builders import (
    with_source_position,
    to_epoch_millis,
    make_play,
    record,
    write_lines,
    write_rows,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.plans import measure_max_scan_and_shuffle_rows


def always_narrowed(stored, batch, keys):
    return stored.join(batch.select(*keys), list(keys), "left_semi").select(
        *stored.columns
    )


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that streams a table as three out-of-order files with injected failures.

    The query fails once just before a commit and once just after. Stored tables are always
    prefiltered to the batch's keys, as they would be if they were large.
    """
    for module in (live, loads, merge):
        monkeypatch.setattr(module, "narrowed_to", always_narrowed)

    def run(start_query, table: Table) -> Snapshot:
        warehouse = create_shallow_clone(spark, awkward_dir, USERS, SONGS, ARTISTS)
        rows = pq.read_table(Path(awkward_dir) / f"{table.name}.parquet")
        original_commit = Transaction.commit

        def process_available_files() -> None:
            start_query(
                warehouse, stream_table(spark, str(tmp_path), table)
            ).awaitTermination()

        def run_with_failure(after_commit: bool) -> None:
            def fail_commit(txn: Transaction) -> None:
                if after_commit:
                    original_commit(txn)
                raise OSError("made-up crash")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(Transaction, "commit", fail_commit)
                process_available_files()

        def write_input_file(file_index: int) -> None:
            pq.write_table(
                rows.take(list(range(file_index, len(rows), 3))),
                tmp_path / f"{file_index}.parquet",
            )

        write_input_file(2)
        process_available_files()
        write_input_file(1)
        run_with_failure(after_commit=False)
        run_with_failure(after_commit=True)
        write_input_file(0)
        process_available_files()
        return warehouse.snapshot()

    return run


@pytest.mark.parametrize(
    ("follow", "table", "statement"),
    [
        (loads.follow_users, USERS, "stream_upsert_users"),
        (dedup.follow_distinct_events, dedup.DISTINCT_EVENTS, "stream_dedup_events"),
        (live.follow_hourly_plays, live.HOURLY_PLAYS, "stream_hourly_plays"),
        (live.follow_trending_songs, live.TRENDING_SONGS, "stream_trending_songs"),
        (
            live.follow_listening_sessions,
            live.LISTENING_SESSIONS,
            "stream_listening_sessions",
        ),
    ],
)
def test_output_is_independent_of_arrival_order_and_failures(
    run_roughly, awkward_dir, follow, table, statement
):
    assert_matches_sql(
        run_roughly(follow, LOG_EVENTS).read(table), statement, awkward_dir
    )


def test_facts_and_time_dimension_are_written_exactly_once(run_roughly, awkward_dir):
    snapshot = run_roughly(loads.follow_plays, LOG_EVENTS)
    facts_df = snapshot.read(SONGPLAYS, lineage=True)
    assert_matches_sql(facts_df, "stream_load_songplays", awkward_dir)
    assert_matches_sql(snapshot.read(TIME), "dim_time", awkward_dir)
    assert sorted(row.songplay_id for row in facts_df.collect()) == list(
        range(1, facts_df.count() + 1)
    )
    assert set(collect_sorted_rows(snapshot.read(REJECTS), "reason")) == {
        ("bad_time",),
        ("bad_user",),
    }


def test_first_catalog_file_takes_precedence_even_if_it_arrives_last(
    run_roughly, awkward_dir
):
    snapshot = run_roughly(loads.follow_catalog, SONG_FILES)
    songs_df = with_artist_name(snapshot.read(SONGS), snapshot.read(ARTISTS), "left")
    assert_matches_sql(songs_df, "stream_ingest_catalog", awkward_dir)


def test_late_play_merges_two_sessions_across_midnight(spark, warehouse, tmp_path):
    def ingest_batch(file_name: str, *timestamps: str) -> list[tuple]:
        write_rows(
            tmp_path / "events" / file_name,
            LOG_EVENTS,
            with_source_position(
                file_name, [make_play(ts=to_epoch_millis(ts)) for ts in timestamps]
            ),
        )
        stream_df = stream_table(spark, str(tmp_path / "events"), LOG_EVENTS)
        live.follow_listening_sessions(warehouse, stream_df).awaitTermination()
        return collect_sorted_rows(
            warehouse.snapshot().read(live.LISTENING_SESSIONS), "plays"
        )

    assert ingest_batch(
        "a.parquet", "2025-01-01 12:00", "2025-01-05 23:40", "2025-01-06 00:40"
    ) == [(1,), (1,), (1,)]
    assert ingest_batch("b.parquet", "2025-01-06 00:10") == [(1,), (3,)]


def test_late_play_extends_start_of_multi_day_session(spark, warehouse, tmp_path):
    start_ms = to_epoch_millis("2025-01-01 12:00")
    interval_ms = 1_200_000
    batches = [
        [make_play(ts=start_ms + index * interval_ms) for index in range(300)],
        [make_play(userId="2", ts=start_ms + 299 * interval_ms)],
        [make_play(ts=start_ms - interval_ms)],
    ]
    for index, events in enumerate(batches):
        write_rows(
            tmp_path / "events" / f"{index}.parquet",
            LOG_EVENTS,
            with_source_position(str(index), events),
        )
        stream_df = stream_table(spark, str(tmp_path / "events"), LOG_EVENTS)
        live.follow_listening_sessions(warehouse, stream_df).awaitTermination()
    assert collect_sorted_rows(
        warehouse.snapshot().read(live.LISTENING_SESSIONS), "user_id", "plays"
    ) == [(1, 301), (2, 1)]


@pytest.mark.parametrize(
    ("follow", "table"),
    [
        (dedup.follow_distinct_events, dedup.DISTINCT_EVENTS),
        (live.follow_listening_sessions, live.LISTENING_SESSIONS),
    ],
)
def test_late_event_scans_only_relevant_partitions(
    spark, warehouse, tmp_path, monkeypatch, written, follow, table
):
    def ingest_batch(file_name: str, events: list[dict]) -> None:
        write_rows(
            tmp_path / "events" / file_name,
            LOG_EVENTS,
            with_source_position(file_name, events),
        )
        follow(
            warehouse, stream_table(spark, str(tmp_path / "events"), LOG_EVENTS)
        ).awaitTermination()

    users, days = range(20), range(1, 31)
    ingest_batch(
        "a.parquet",
        [
            make_play(userId=str(user), ts=to_epoch_millis(f"2025-01-{day:02}"))
            for day in days
            for user in users
        ],
    )
    written.clear()
    original_read, input_files = Snapshot.read, set()

    def read_and_track_files(*args, **kwargs):
        df = original_read(*args, **kwargs)
        input_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(Snapshot, "read", read_and_track_files)
    ingest_batch("b.parquet", [make_play(ts=to_epoch_millis("2025-01-05"))])
    rows_scanned, rows_shuffled = measure_max_scan_and_shuffle_rows(
        written, f"{warehouse.root}/{table.name}/"
    )
    assert (
        rows_scanned == len(users)
        and rows_shuffled <= len(users)
        and len(input_files) <= 3
    )
    assert warehouse.snapshot().read(table).count() == len(users) * len(days)


def test_running_stream_compacts_small_files(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "BATCHES_PER_COMPACTION", 3)
    for user in "123":
        write_rows(
            tmp_path / "events" / f"{user}.parquet",
            LOG_EVENTS,
            with_source_position(user, [make_play(userId=user)]),
        )
    stream_df = stream_table(
        spark, str(tmp_path / "events"), LOG_EVENTS, files_per_batch=1
    )
    dedup.follow_distinct_events(warehouse, stream_df).awaitTermination()
    snapshot = warehouse.snapshot()
    assert (
        len(snapshot.parts(dedup.DISTINCT_EVENTS)),
        snapshot.read(dedup.DISTINCT_EVENTS).count(),
    ) == (1, 3)


def test_raw_log_files_are_ingested_once_and_feed_downstream_queries(
    spark, warehouse, tmp_path
):
    source_path = str(tmp_path / "logs")
    events_path = str(tmp_path / "events.parquet")
    # The second line is intentionally truncated.
    for file_name, lines in {
        "01/a.json": [make_play(), '{"page": "Ho', make_play(userId="2")],
        "02/a.json": [make_play()],
    }.items():
        write_lines(tmp_path / "logs" / file_name, *lines)
        ingest_log_files(spark, source_path, events_path).awaitTermination()
    loads.follow_plays(
        warehouse, stream_table(spark, events_path, LOG_EVENTS)
    ).awaitTermination()
    assert collect_sorted_rows(
        warehouse.snapshot().read(SONGPLAYS, lineage=True), "line_no", "user_id"
    ) == [(1, 1), (1, 1), (3, 2)]
    assert spark.read.parquet(events_path).count() == 3
    quarantined_df = spark.read.parquet(
        *map(str, Path(events_path).glob("*/_unreadable/*.parquet"))
    )
    assert collect_sorted_rows(quarantined_df, "line_no", "fault") == [(2, "not_json")]


def test_concurrent_streams_can_share_a_warehouse(spark, awkward_dir):
    warehouse = create_shallow_clone(spark, awkward_dir, USERS, SONGS, ARTISTS)
    streaming_jobs = (loads.follow_plays, loads.follow_users, live.follow_hourly_plays)
    for query in [
        start_query(warehouse, stream_events(spark, awkward_dir))
        for start_query in streaming_jobs
    ]:
        query.awaitTermination()
    snapshot = warehouse.snapshot()
    assert_matches_sql(
        snapshot.read(SONGPLAYS, lineage=True), "stream_load_songplays", awkward_dir
    )
    assert_matches_sql(snapshot.read(USERS), "stream_upsert_users", awkward_dir)
    assert_matches_sql(
        snapshot.read(live.HOURLY_PLAYS), "stream_hourly_plays", awkward_dir
    )


def test_stream_reprocesses_all_files_after_reset(spark, warehouse, tmp_path):
    write_lines(
        tmp_path / "songs/A/one.json", record("SO1", "Dawn", 200.0, "AR1", "Ash")
    )
    for _ in range(2):
        reset(warehouse)
        loads.follow_catalog(
            warehouse, stream_song_files(spark, str(tmp_path / "songs"))
        ).awaitTermination()
        assert collect_sorted_rows(warehouse.snapshot().read(SONGS), "song_id") == [
            ("SO1",)
        ]
