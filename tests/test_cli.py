"""End-to-end CLI tests, from raw files to query results."""

from datetime import datetime
from pathlib import Path

from playmart.cli import main
from playmart.jobs import JOBS
from playmart.schema import SONGPLAY_BATCHES, SONGPLAYS, Table
from tests.builders import make_play, record, write_lines, write_rows
from tests.compare import assert_matches_sql, collect_sorted_rows


def test_load_merge_check_and_query_warehouse(spark, tmp_path, capsys):
    warehouse, songs, logs, report = (
        str(tmp_path / name) for name in ("warehouse", "songs", "logs", "report")
    )
    write_lines(tmp_path / "songs/a.json", record("SO1", "Dawn", 200.0, "AR1", "Birch"))
    write_lines(tmp_path / "logs/a.json", make_play())
    assert main(["load", warehouse, songs, logs, "--strict"]) == 0
    write_lines(tmp_path / "logs/b.json", make_play(), make_play(sessionId=11))
    assert main(["merge", warehouse, songs, logs]) == 0
    assert main(["compact", warehouse]) == 0
    assert main(["check", warehouse]) == 0

    assert main(["run", "top_users", warehouse, "--output", report]) == 0
    assert collect_sorted_rows(spark.read.parquet(report), "full_name", "plays") == [
        ("Ann Lee", 2)
    ]
    main(
        [
            "sql",
            warehouse,
            "SELECT upper(name) FROM artists WHERE artist_id = :id",
            "--values",
            '{"id": "AR1"}',
        ]
    )
    assert "BIRCH" in capsys.readouterr().out


def test_adopt_exported_tables_then_stream_upserts(spark, small_dir, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    report = str(tmp_path / "report")
    main(["adopt", warehouse, small_dir])
    main(["follow", "users", warehouse, f"{small_dir}/log_events.parquet"])
    main(["sql", warehouse, "SELECT * FROM users", "--output", report])
    assert_matches_sql(spark.read.parquet(report), "stream_upsert_users", small_dir)


def test_land_writes_tables_readable_by_jobs(spark, tmp_path):
    write_lines(tmp_path / "songs/a.json", record("SO1", "Dawn", 200.0, "AR1", "Birch"))
    write_lines(tmp_path / "logs/a.json", make_play(), "", make_play(userId="guest"))
    write_lines(tmp_path / "logs/a.json.tmp", make_play())
    data_dir = tmp_path / "data"
    for kind, source, table in [
        ("files", "songs", "song_files"),
        ("records", "songs", "song_records"),
        ("lines", "logs", "log_lines"),
        ("events", "logs", "log_events"),
        ("faults", "logs", "faults"),
    ]:
        main(["land", kind, str(tmp_path / source), str(data_dir / f"{table}.parquet")])
    counts = collect_sorted_rows(
        JOBS["count_source_files"](spark, str(data_dir)),
        "source",
        "files",
        "ignored_files",
        "records",
    )
    assert counts == [("catalog", 1, 0, 1), ("logs", 1, 1, 2)]
    assert collect_sorted_rows(JOBS["dim_songs"](spark, str(data_dir)), "title") == [
        ("Dawn",)
    ]
    assert collect_sorted_rows(JOBS["dim_users"](spark, str(data_dir)), "user_id") == [
        (1,)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(data_dir / "faults.parquet")), "line_no", "reason"
    ) == [(3, "bad_user")]


def test_export_and_import_plays_round_trip(spark, warehouse, tmp_path):
    write_lines(
        tmp_path / "logs/a.json",
        make_play(location="O'Town |\r\nEast\n"),
        make_play(page="Home"),
    )
    main(["export-plays", str(tmp_path / "logs"), str(tmp_path / "transfer")])
    main(["import-plays", warehouse.root, str(tmp_path / "transfer")])
    assert collect_sorted_rows(
        warehouse.snapshot().read(SONGPLAYS), "user_id", "location"
    ) == [(1, "O'Town |\r\nEast\n")]


def test_loads_jsonl_catalog_explicit_columns_and_fact_batches(
    spark, warehouse, tmp_path, capsys
):
    songs, extra_songs, facts = (
        tmp_path / name for name in ("songs", "more.parquet", "facts.parquet")
    )
    write_lines(
        songs / "a.json",
        record("SO1", "Dawn", 200.0, "AR1", "Ash"),
        record("SO2", "Dusk", 9.0, "AR2", "Elm"),
    )
    write_rows(
        extra_songs,
        Table("more", dict.fromkeys("abcd", "string")),
        [("99.5", "Tide", "AR2", "SO3")],
    )
    write_rows(
        facts, SONGPLAY_BATCHES, [(1, 1, 70, datetime(2025, 1, 1), 5, *[None] * 6)]
    )
    assert (
        main(["load-catalog", warehouse.root, str(songs), "--by-line", "--strict"]) == 0
    )
    append_args = [
        "append",
        warehouse.root,
        "songs",
        str(extra_songs),
        "--columns",
        "duration",
        "title",
        "artist_id",
        "song_id",
    ]
    assert [
        main(append_args),
        main(append_args),
        main(["add-facts", warehouse.root, str(facts)]),
    ] == [0, 1, 0]
    main(["find-song", warehouse.root, "Tide", "Elm", "99.5"])
    assert "SO3" in capsys.readouterr().out
    assert collect_sorted_rows(warehouse.snapshot().read(SONGPLAYS), "songplay_id") == [
        (70,)
    ]


def test_rejected_load_exits_nonzero_and_logs_reason(spark, tmp_path, caplog):
    write_lines(tmp_path / "logs/a.json", make_play(userId="guest"))
    assert (
        main(
            [
                "load-logs",
                str(tmp_path / "warehouse"),
                str(tmp_path / "logs"),
                "--strict",
            ]
        )
        == 1
    )
    assert "line 1: bad_user" in caplog.text


def test_run_passes_settings_to_job(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "busiest_hours",
            small_dir,
            "--set",
            "limit=3",
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 3


def test_all_jobs_are_listed_and_documented(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in jobs_doc] == []
