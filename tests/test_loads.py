"""End-to-end load tests using directories of JSON files on disk. The malformed lines are synthetic."""

import json
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from playmart.jobs import JOBS
from playmart.plans.corrections import (
    REPAIRS,
    backfill_facts,
    reload_day,
    replace_day_facts,
)
from playmart.plans.incremental import (
    append_new_plays,
    merge_catalog,
    merge_sources,
    merge_logs,
)
from playmart.plans.rebuild import (
    rebuild,
    rebuild_catalog,
    rebuild_catalog_from_jsonl,
    rebuild_logs,
)
from playmart.plans.screening import read_log_source
from playmart.plans.strict import append_valid_batches, load_valid_files
from playmart.reports.audience import most_active_users
from playmart.reports.traffic import count_plays_by
from playmart.schema import (
    ARTISTS,
    LOG_EVENTS,
    LOG_LINES,
    REJECTS,
    SONG_FILES,
    SONGPLAY_BATCHES,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.star.plays import valid_plays
from playmart.streaming import loads
from playmart.warehouse.constraints import ConstraintViolation
from playmart.warehouse.exports import open_star, create_shallow_clone
from playmart.warehouse.store import Warehouse
from tests.builders import (
    make_df,
    with_source_position,
    to_epoch_millis,
    make_play,
    record,
    write_lines,
    write_rows,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.plans import measure_max_scan_and_shuffle_rows

SONG_RECORDS = [
    record("SO1", "Old Title", 200.0, "AR1", "Ash"),
    record("SO1", "Dawn", 200.0, "AR2", "Birch", artist_location="Oslo"),
    record("SO2", "Dawn", 250.0, "AR3", "Cedar", artist_location=""),
    record("SO3", "It's Late", 180.0, "AR4", "Cedar"),
    record("SO4", "Tide", 100.0, "AR2", "Birch", artist_location="Bergen"),
]
USER_BO = {
    "userId": "2",
    "firstName": "Bo",
    "lastName": "Ray",
    "gender": "M",
    "artist": "Nobody",
}
USER_CY = {"userId": "3", "firstName": "Cy", "gender": None, "sessionId": 30}
EVENTS = [
    make_play(ts=to_epoch_millis("2018-12-31 00:00:00.123")),
    make_play(
        ts=to_epoch_millis("2018-12-31 00:00:00.123"),
        sessionId=20,
        song="Tide",
        length=99.0,
        **USER_BO,
    ),
    make_play(
        ts=to_epoch_millis("2018-12-31 01:00"),
        firstName="Anna",
        level="paid",
        song="Tide",
        length=100.5,
    ),
    make_play(ts=to_epoch_millis("2018-12-31 01:00"), page="Home"),
    make_play(
        ts=to_epoch_millis("2021-01-01"),
        song="It's Late",
        artist="Cedar",
        length=180.0,
        **USER_CY,
    ),
    {"page": "Home", "ts": to_epoch_millis("2021-01-01 00:01"), "userId": ""},
    make_play(
        ts=to_epoch_millis("2018-12-30"),
        sessionId=21,
        level="paid",
        song="Unknown",
        **USER_BO,
    ),
]


def write_sources(folder: Path) -> tuple[str, str]:
    for index, song in enumerate(SONG_RECORDS):
        write_lines(folder / f"songs/A/{index}/track.json", song)
    write_lines(folder / "logs/2018/12/a.json", *EVENTS[:3])
    write_lines(folder / "logs/2021/01/a.json", *EVENTS[3:])
    return str(folder / "songs"), str(folder / "logs")


def read_warehouse_tables(warehouse: Warehouse) -> list:
    snapshot = warehouse.snapshot()
    return [
        collect_sorted_rows(snapshot.read(table)) for table in (*STAR_TABLES, REJECTS)
    ]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    folder = tmp_path_factory.mktemp("built")
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    catalog_report, log_report = rebuild(warehouse, *write_sources(folder), strict=True)
    assert (catalog_report.files, catalog_report.written) == (
        5,
        {"songs": 4, "artists": 3},
    )
    assert (log_report.files, log_report.written) == (
        2,
        {"songplays": 7, "time": 4, "users": 2},
    )
    return warehouse


@pytest.fixture
def copy(spark, built) -> Warehouse:
    return create_shallow_clone(spark, built.root, *STAR_TABLES)


def test_dimensions_use_last_catalog_record_and_last_logged_play(built):
    snapshot = built.snapshot()
    assert collect_sorted_rows(
        snapshot.read(SONGS).filter("song_id = 'SO1'"), "title"
    ) == [("Dawn",)]
    assert collect_sorted_rows(snapshot.read(ARTISTS), "artist_id", "location") == [
        ("AR2", "Bergen"),
        ("AR3", ""),
        ("AR4", None),
    ]
    assert collect_sorted_rows(
        snapshot.read(USERS), "user_id", "first_name", "level"
    ) == [(1, "Anna", "paid"), (2, "Bo", "paid")]


def test_time_dimension_uses_iso_week_and_calendar_year(built):
    assert_rows(
        built.snapshot().read(TIME).select("start_time", "week", "year", "weekday"),
        [
            (datetime(2018, 12, 30), 52, 2018, 6),
            (datetime(2018, 12, 31, 0, 0, 0, 123000), 1, 2018, 0),
            (datetime(2018, 12, 31, 1), 1, 2018, 0),
            (datetime(2021, 1, 1), 53, 2021, 4),
        ],
    )


def test_loose_matching_fans_out_and_keeps_unmatched_plays(built):
    facts_df = built.snapshot().read(SONGPLAYS)
    assert_rows(
        facts_df.select("song_id", "artist_id"),
        [
            ("SO1", "AR2"),
            ("SO2", "AR2"),
            ("SO4", None),
            (None, "AR2"),
            ("SO3", "AR3"),
            ("SO3", "AR4"),
            (None, None),
        ],
    )
    assert collect_sorted_rows(facts_df, "songplay_id") == [
        (songplay_id,) for songplay_id in range(1, 8)
    ]


def test_reports_are_sorted_by_plays_descending(built):
    facts_df, users_df, time_df = map(built.snapshot().read, (SONGPLAYS, USERS, TIME))
    assert most_active_users(facts_df, users_df).select(
        "user_id", "plays"
    ).collect() == [(1, 1), (2, 1)]
    assert most_active_users(facts_df, users_df, all_levels=True).select(
        "user_id", "plays"
    ).collect() == [(1, 3), (2, 2)]
    assert count_plays_by(facts_df, time_df, "weekday").collect() == [
        (0, 4),
        (4, 2),
        (6, 1),
    ]
    assert count_plays_by(facts_df, time_df, "hour").collect() == [(0, 6), (1, 1)]


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        (make_play(userId=""), "bad_user"),
        (make_play(ts=None), "bad_time"),
        ('{"page": "Home", "ts": 15', "not_json"),
    ],
)
def test_strict_load_fails_on_single_invalid_line(copy, tmp_path, line, reason):
    write_lines(tmp_path / "logs/a.json", make_play(), line)
    version = copy.version()
    with pytest.raises(ConstraintViolation, match=f"line 2: {reason}"):
        rebuild_logs(copy, str(tmp_path / "logs"), strict=True)
    assert copy.version() == version


def test_invalid_song_file_fails_strict_load_and_is_otherwise_quarantined(
    warehouse, tmp_path
):
    songs_dir, _ = write_sources(tmp_path)
    write_lines(
        tmp_path / "songs/untitled.json", record("SO9", None, 1.0, "AR9", "Elm")
    )
    with pytest.raises(ConstraintViolation, match="missing_title"):
        rebuild_catalog(warehouse, songs_dir, strict=True)
    (tmp_path / "songs/empty.json").touch()
    report = rebuild_catalog(warehouse, songs_dir)
    assert (report.files, report.rejected) == (7, 1)
    (reject,) = warehouse.snapshot().read(REJECTS).collect()
    assert (reject.source, reject.reason, "SO9" in reject.content) == (
        "catalog",
        "missing_title",
        True,
    )


def test_resumed_rebuild_skips_catalog_after_log_failure(warehouse, built, tmp_path):
    songs_dir, _ = write_sources(tmp_path)
    late_logs_dir = str(tmp_path / "later/logs")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        rebuild(warehouse, songs_dir, late_logs_dir)
    assert warehouse.snapshot().read(SONGS).count() == 4

    write_sources(tmp_path / "later")
    assert [
        report.source
        for report in rebuild(warehouse, songs_dir, late_logs_dir, resume=True)
    ] == ["logs"]
    assert rebuild(warehouse, songs_dir, late_logs_dir, resume=True) == []
    assert read_warehouse_tables(warehouse)[1:] == read_warehouse_tables(built)[1:]


def test_merge_keeps_first_seen_names_and_is_idempotent(warehouse, tmp_path):
    sources = write_sources(tmp_path)
    write_lines(tmp_path / "logs/2021/01/b.json", EVENTS[2], make_play(userId="guest"))
    merge_sources(warehouse, *sources)
    snapshot = warehouse.snapshot()
    first_run_tables = read_warehouse_tables(warehouse)
    assert collect_sorted_rows(snapshot.read(USERS), "first_name", "level") == [
        ("Ann", "paid"),
        ("Bo", "paid"),
    ]
    assert collect_sorted_rows(
        snapshot.read(SONGS).filter("song_id = 'SO1'"), "title"
    ) == [("Old Title",)]
    assert collect_sorted_rows(snapshot.read(REJECTS), "line_no", "reason") == [
        (2, "bad_user")
    ]

    merge_sources(warehouse, *sources)
    assert read_warehouse_tables(warehouse) == first_run_tables


def test_rejected_file_writes_no_rows_to_any_table(copy, tmp_path):
    write_lines(tmp_path / "logs/good.json", make_play())
    write_lines(tmp_path / "logs/bad.json", make_play(userId="9", ts=5), "{")
    status_df = load_valid_files(copy, str(tmp_path / "logs"))
    assert collect_sorted_rows(status_df, "status", "facts_stored") == [
        ("committed", 2),
        ("rolled_back", 0),
    ]
    snapshot = copy.snapshot()
    assert (
        collect_sorted_rows(snapshot.read(USERS), "user_id"),
        collect_sorted_rows(snapshot.read(TIME), "year"),
    ) == ([(1,)], [(2025,)])


def test_rejected_batch_writes_no_rows(spark, copy):
    batch_rows = [
        {
            "entry_no": entry_no,
            "batch_id": batch_id,
            "songplay_id": key,
            "start_time": datetime.min,
            "user_id": 5,
        }
        for entry_no, (batch_id, key) in enumerate(
            [(1, 100), (1, 7), (2, 101), (2, 102), (3, 103), (4, 103)]
        )
    ]
    append_valid_batches(copy, make_df(spark, SONGPLAY_BATCHES, batch_rows))
    assert collect_sorted_rows(
        copy.snapshot().read(SONGPLAYS).filter("user_id = 5"), "songplay_id"
    ) == [(101,), (102,)]


def test_reload_day_twice_adds_no_duplicates_and_preserves_other_partitions(
    spark, copy, tmp_path
):
    write_lines(
        tmp_path / "logs/a.json",
        make_play(ts=to_epoch_millis("2018-12-31 23:59:59.999"), song="Unknown"),
        make_play(),
    )
    plays_df = read_log_source(spark, str(tmp_path / "logs")).accepted
    other_days = ["2018-12-30", "2021-01-01", "2025-01-06"]
    rows_before = collect_sorted_rows(copy.snapshot().read(SONGPLAYS, other_days))
    for new_id in (8, 9):
        reload_day(copy, plays_df, date(2018, 12, 31))
        assert collect_sorted_rows(
            copy.snapshot().read(SONGPLAYS, ["2018-12-31"]), "songplay_id"
        ) == [(new_id,)]
    assert (
        collect_sorted_rows(copy.snapshot().read(SONGPLAYS, other_days)) == rows_before
    )


def test_new_songplay_ids_continue_from_max_exported_id(spark, small_dir):
    max_id = max(
        row.songplay_id for row in open_star(spark, small_dir).read(SONGPLAYS).collect()
    )
    for added_df in (
        append_new_plays(spark, small_dir),
        replace_day_facts(spark, small_dir).filter("action != 'kept'"),
    ):
        ids = sorted(row.songplay_id for row in added_df.collect())
        assert ids and ids == list(range(max_id + 1, max_id + 1 + len(ids)))


def test_task_retries_do_not_drop_or_duplicate_facts(spark, copy):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    events_df = make_df(
        spark,
        LOG_EVENTS,
        with_source_position(
            "a.json", [make_play(userId=str(user)) for user in range(100, 200)]
        ),
    )
    plays_df = valid_plays(events_df).coalesce(2)
    reload_day(
        copy, plays_df.mapInArrow(fail_first_attempt, plays_df.schema), date(2025, 1, 6)
    )
    facts = copy.snapshot().read(SONGPLAYS, ["2025-01-06"]).collect()
    assert sorted(row.songplay_id for row in facts) == list(range(8, 208))
    assert sorted(row.user_id for row in facts) == sorted([*range(100, 200)] * 2)


def test_hidden_files_are_loaded_and_counted(warehouse, tmp_path):
    for index, name in enumerate(
        ["a/1.json", "a/_2.json", "_b/3.json", "a/b/c/.d/.4.json"]
    ):
        write_lines(
            tmp_path / "songs" / name, record(f"SO{index}", "Dawn", 1.0, "AR1", "Ash")
        )
        write_lines(tmp_path / "logs" / name, "", make_play(userId=str(index)))
    catalog_report, log_report = rebuild(
        warehouse, str(tmp_path / "songs"), str(tmp_path / "logs"), strict=True
    )
    assert (
        catalog_report.files,
        catalog_report.written["songs"],
        log_report.files,
        log_report.written["users"],
    ) == (4, 4, 4, 4)


def test_jsonl_catalog_load_reports_counts_per_file(warehouse, tmp_path):
    write_lines(
        tmp_path / "songs/_a.json",
        SONG_RECORDS[0],
        "",
        SONG_RECORDS[1],
        "{",
        SONG_RECORDS[2],
    )
    write_lines(tmp_path / "songs/b.json", *SONG_RECORDS[3:])
    write_lines(tmp_path / "songs/c.json")
    file_stats_df = rebuild_catalog_from_jsonl(warehouse, str(tmp_path / "songs"))
    assert [row[1:] for row in sorted(file_stats_df.collect())] == [
        (4, 1, 2, 1),
        (2, 0, 2, 2),
        (0, 0, 0, 0),
    ]
    snapshot = warehouse.snapshot()
    assert collect_sorted_rows(
        snapshot.read(SONGS).filter("song_id = 'SO1'"), "title"
    ) == [("Dawn",)]
    assert collect_sorted_rows(snapshot.read(REJECTS), "line_no", "reason") == [
        (4, "not_json")
    ]


@pytest.mark.usefixtures("as_if_large")
def test_raw_file_load_matches_landed_table_load_and_numbers_lines_once(
    spark, small_dir, tmp_path, written
):
    log_files = defaultdict(dict)
    for row in pq.read_table(f"{small_dir}/log_lines.parquet").to_pylist():
        log_files[row["file_path"]][row["line_no"]] = row["line"]
    for name, lines in log_files.items():
        write_lines(
            tmp_path / "logs" / name, *(lines[line_no] for line_no in sorted(lines))
        )
    for row in pq.read_table(f"{small_dir}/song_files.parquet").to_pylist():
        write_lines(tmp_path / "songs" / row["file_path"], row["content"])

    def rebuild_and_collect(name: str, *sources: str) -> list:
        rebuild(warehouse := Warehouse(spark, str(tmp_path / name)), *sources)
        return [
            collect_sorted_rows(warehouse.snapshot().read(table).drop("songplay_id"))
            for table in STAR_TABLES
        ]

    from_files = rebuild_and_collect(
        "from_files", str(tmp_path / "songs"), str(tmp_path / "logs")
    )
    assert (
        sum(
            any("playmart-blocks" in file for file in df.inputFiles()) for df in written
        )
        == 1
    )
    assert from_files == rebuild_and_collect(
        "landed", f"{small_dir}/song_files.parquet", f"{small_dir}/log_lines.parquet"
    )


def test_single_day_merge_scans_only_that_partition(warehouse, tmp_path, written):
    history = [
        make_play(ts=to_epoch_millis(f"2025-01-{day:02} {hour:02}:00"))
        for day in range(1, 31)
        for hour in range(10)
    ]
    write_lines(tmp_path / "history/a.json", *history)
    write_lines(
        tmp_path / "new/a.json",
        make_play(ts=to_epoch_millis("2025-01-15 03:00")),
        make_play(ts=to_epoch_millis("2025-01-15 23:00")),
    )
    merge_logs(warehouse, str(tmp_path / "history"))
    written.clear()
    assert merge_logs(warehouse, str(tmp_path / "new")).written == {
        "songplays": 1,
        "time": 1,
        "users": 0,
    }
    for table in (SONGPLAYS, TIME):
        assert (
            measure_max_scan_and_shuffle_rows(
                written, f"{warehouse.root}/{table.name}/"
            )[0]
            == 10
        )


def test_backfill_preserves_ids_and_other_partitions_and_is_idempotent(
    spark, copy, built, tmp_path
):
    write_lines(
        tmp_path / "late/a.json", record("SO8", "Unknown", 300.0, "AR8", "Someone")
    )
    write_lines(
        tmp_path / "late/b.json", record("SO9", "Unknown", 200.0, "AR8", "Someone")
    )
    write_lines(tmp_path / "late/c.json", record("SO7", "Dawn", 999.0, "AR7", "Cedar"))
    merge_catalog(copy, str(tmp_path / "late"))
    snapshot_before = copy.snapshot()
    plays_df = read_log_source(spark, f"{built.root}/../logs").accepted
    (unmatched_row,) = snapshot_before.read(SONGPLAYS, ["2018-12-30"]).collect()

    assert backfill_facts(copy, plays_df) == 2
    unchanged_df, backfilled_df = copy.snapshot().split_against(
        snapshot_before, SONGPLAYS
    )
    expected_updates = [{"song_id": "SO8"}, {"song_id": "SO9", "songplay_id": 8}]
    assert_rows(
        backfilled_df,
        [
            tuple((unmatched_row.asDict() | update).values())
            for update in expected_updates
        ],
    )
    assert unchanged_df.count() == 6
    assert (
        collect_sorted_rows(copy.snapshot().read(REPAIRS), "loaded_id")
        == [(unmatched_row.songplay_id,)] * 2
    )
    assert backfill_facts(copy, plays_df) == 0


def test_malformed_json_and_negative_zero_user_id_are_quarantined(spark, tmp_path):
    lines = [
        '{"page":"NextSong","ts":5,"userId":"7"}],"more":[{"ts":2}',
        '{"page":"NextSong","ts":5,"userId":-0}',
    ]
    lines.append('{"page":"NextSong","ts":5,"userId":8,"song":1.50,"length":1}')
    write_rows(
        tmp_path / "log_lines.parquet",
        LOG_LINES,
        with_source_position("a.json", [{"line": line} for line in lines]),
    )
    song = json.dumps(record("SO1", "1.50", 2.0, "AR1", "Ash"))
    write_rows(tmp_path / "song_files.parquet", SONG_FILES, [("a.json", song)])

    def run_job(job_name: str):
        return JOBS[job_name](spark, str(tmp_path))

    assert collect_sorted_rows(
        run_job("quarantine_log_lines"), "line_no", "reason"
    ) == [(1, "not_json"), (2, "bad_user")]
    assert collect_sorted_rows(run_job("full_load"), "user_id", "title") == [
        (8, "1.50")
    ]
    assert collect_sorted_rows(
        run_job("type_violations").filter("field = 'userId'"),
        "values_checked",
        "violations",
    ) == [(2, 1)]
    assert collect_sorted_rows(
        run_job("log_field_drift").filter("field = 'ts'"), "lines_present"
    ) == [(2,)]
