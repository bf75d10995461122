"""Test warehouse transactions, constraints, date partitioning and maintenance."""

from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from playmart import scratch
from playmart.plans.reset import reset
from playmart.plans.strict import bulk_append
from playmart.quality.warehouse import check_warehouse, compare_replay
from playmart.reports.adhoc import run_sql
from playmart.schema import REJECTS, SONGPLAYS, SONGS, STAR_TABLES, USERS, Table
from playmart.session import run_concurrently
from playmart.warehouse.constraints import ConstraintViolation
from playmart.warehouse.exports import create_shallow_clone
from playmart.warehouse.manifest import WriteConflict
from playmart.warehouse.namespace import (
    describe_namespace,
    drop_namespace,
    register_namespace,
    list_table_names,
)
from playmart.warehouse.store import Warehouse
from tests.builders import make_df, write_rows
from tests.compare import assert_rows, collect_sorted_rows

USER_ANN = (1, "Ann", "O'Lee", "F", "free")
USER_BO = (2, "Bo", "Ray", None, None)


def create_songplays_df(spark, *ids_and_days):
    rows = [
        {"songplay_id": songplay_id, "start_time": datetime(2025, 1, day), "user_id": 1}
        for songplay_id, day in ids_and_days
    ]
    return make_df(spark, SONGPLAYS, rows)


def append(warehouse, table, df):
    with warehouse.transaction() as txn:
        txn.append(table, df)


def collect_songplay_ids(df) -> list[int]:
    return sorted(row.songplay_id for row in df.collect())


def test_transactions_provide_snapshot_isolation(spark, warehouse):
    append(warehouse, USERS, make_df(spark, USERS, [USER_ANN]))
    old_snapshot = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.replace(USERS, make_df(spark, USERS, [USER_BO]))
        assert_rows(txn.read(USERS), [USER_BO])
        assert_rows(warehouse.snapshot().read(USERS), [USER_ANN])
    assert_rows(warehouse.snapshot().read(USERS), [USER_BO])
    assert_rows(old_snapshot.read(USERS), [USER_ANN])


@pytest.mark.parametrize(
    "users", [[USER_ANN, USER_ANN], [(None, *USER_ANN[1:])], [(1, None, *USER_ANN[2:])]]
)
def test_constraint_violation_rolls_back_all_tables(spark, warehouse, users):
    with pytest.raises(ConstraintViolation), warehouse.transaction() as txn:
        txn.append(SONGPLAYS, create_songplays_df(spark, (1, 1)))
        txn.append(USERS, make_df(spark, USERS, users))
    assert warehouse.snapshot().read(SONGPLAYS).isEmpty()


@pytest.mark.parametrize(
    "table", [SONGPLAYS, USERS, REJECTS], ids=lambda table: table.name
)
def test_empty_append_adds_no_data_directory(spark, warehouse, table):
    for empty_df in (
        make_df(spark, table, []),
        warehouse.snapshot().read(table).distinct(),
    ):
        append(warehouse, table, empty_df)
    assert warehouse.snapshot().parts(table) == []


def test_concurrent_appends_conflict_only_on_same_keyed_table(spark, warehouse):
    first_txn, second_txn, third_txn = (warehouse.begin() for _ in range(3))
    first_txn.append(USERS, make_df(spark, USERS, [USER_ANN]))
    second_txn.append(SONGPLAYS, create_songplays_df(spark, (1, 1)))
    third_txn.append(USERS, make_df(spark, USERS, [USER_ANN]))
    for txn in (first_txn, second_txn):
        txn.append(
            REJECTS, make_df(spark, REJECTS, [{"source": "logs", "reason": "not_json"}])
        )
        txn.commit()
    with pytest.raises(WriteConflict, match="users"):
        third_txn.commit()
    assert [
        warehouse.snapshot().read(table).count()
        for table in (USERS, SONGPLAYS, REJECTS)
    ] == [1, 1, 2]


def test_concurrent_commits_are_not_lost(spark, warehouse):
    def commit_note(name: str) -> None:
        with warehouse.transaction() as txn:
            txn.manifest.notes[name] = "done"

    run_concurrently(spark, {name: partial(commit_note, name) for name in "abcdefgh"})
    assert sorted(warehouse.snapshot().manifest.notes) == list("abcdefgh")


@pytest.mark.parametrize("large", [False, True])
def test_upsert_rewrites_only_affected_buckets(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    warehouse = Warehouse(spark, str(tmp_path), buckets=6)
    paid_ann = (*USER_ANN[:4], "paid")
    new_user = (3, "Cy", "Fox", None, None)
    other_users = [(user_id, *USER_BO[1:]) for user_id in range(10, 60)]

    def upsert(*users):
        with warehouse.transaction() as txn:
            txn.upsert(USERS, make_df(spark, USERS, users))
        return warehouse.snapshot()

    append(warehouse, USERS, make_df(spark, USERS, [USER_ANN, *other_users]))
    files_before = set(upsert((*USER_ANN[:4], None), new_user).read(USERS).inputFiles())
    snapshot = upsert(paid_ann)
    assert (
        len(files_before),
        len(files_before.intersection(snapshot.read(USERS).inputFiles())),
    ) == (6, 5)
    register_namespace(snapshot, "upserted")
    clone_snapshot = create_shallow_clone(spark, warehouse.root, USERS).snapshot()
    for users_df in (
        snapshot.read(USERS),
        snapshot.read_as_stored(USERS),
        clone_snapshot.read(USERS),
        spark.table("upserted.users"),
    ):
        assert_rows(users_df, [paid_ann, new_user, *other_users])
    with pytest.raises(ConstraintViolation, match="repeat"):
        upsert(USER_ANN, paid_ann)


def test_version_tracks_latest_commit(warehouse):
    for version in range(20):
        assert warehouse.version() == version
        warehouse.begin().commit()


def test_replay_check_detects_non_idempotent_write(spark, warehouse):
    snapshots = [warehouse.snapshot()]
    for users in ([USER_ANN], [(*USER_ANN[:4], "paid"), USER_BO]):
        with warehouse.transaction() as txn:
            txn.upsert(USERS, make_df(spark, USERS, users))
        snapshots.append(warehouse.snapshot())
    assert_rows(compare_replay(USERS, *snapshots), [("users", 0, 1, 2, 3)])


def test_bulk_append_populates_listed_columns_and_assigns_surrogate_keys(
    spark, warehouse
):
    bulk_append(warehouse, SONGPLAYS, create_songplays_df(spark, (5, 1)))
    df = make_df(spark, "a string, b string", [("7", "2025-01-02 03:04:05")])
    assert bulk_append(warehouse, SONGPLAYS, df, ["user_id", "start_time"]) == 1
    appended_df = warehouse.snapshot().read(SONGPLAYS).filter("user_id = 7")
    assert_rows(appended_df, [(6, datetime(2025, 1, 2, 3, 4, 5), 7, *[None] * 6)])


def test_reset_restores_initial_state_without_deleting_files(spark, warehouse):
    reset(warehouse, "reset_twice")
    initial_description = collect_sorted_rows(describe_namespace(spark, "reset_twice"))
    append(warehouse, USERS, make_df(spark, USERS, [USER_ANN]))
    populated_snapshot = warehouse.snapshot()
    register_namespace(populated_snapshot, "reset_twice")
    reset(warehouse, "reset_twice")
    assert (
        collect_sorted_rows(describe_namespace(spark, "reset_twice"))
        == initial_description
    )
    assert_rows(populated_snapshot.read(USERS), [USER_ANN])


def test_reset_preserves_unrelated_objects_in_namespace(spark, warehouse):
    reset(warehouse, "shared")
    spark.sql("CREATE VIEW shared.theirs AS SELECT 1 AS one")
    reset(warehouse, "shared")
    assert set(list_table_names(spark, "shared")) == {
        "theirs",
        *(table.name for table in STAR_TABLES),
    }


def test_only_library_created_namespaces_are_dropped(spark, warehouse, tmp_path):
    spark.sql(f"CREATE NAMESPACE theirs LOCATION '{tmp_path}/theirs'")
    (tmp_path / "theirs/notes.txt").touch()
    for namespace in ("theirs", "ours"):
        reset(warehouse, namespace)
        drop_namespace(spark, namespace)
    assert (tmp_path / "theirs/notes.txt").exists()
    assert not spark.catalog.databaseExists("ours")


def test_run_sql_exposes_exact_star_schema_and_binds_parameters_safely(
    spark, warehouse
):
    append(warehouse, USERS, make_df(spark, USERS, [USER_ANN, USER_BO]))
    snapshot = warehouse.snapshot()
    for table in STAR_TABLES:
        assert run_sql(snapshot, f"SELECT * FROM {table.name}").columns == list(
            table.columns
        )
    assert_rows(
        run_sql(snapshot, "SELECT * FROM users WHERE last_name = ?", ["O'Lee"]),
        [USER_ANN],
    )
    assert_rows(
        run_sql(
            snapshot,
            "SELECT * FROM users WHERE last_name = :name",
            {"name": "' OR '' = '"},
        ),
        [],
    )


def test_quality_checks_report_and_log_violations_in_invalid_export(
    spark, tmp_path, caplog
):
    for table in STAR_TABLES:
        write_rows(tmp_path / f"stored_{table.name}.parquet", table, [])
    wrong_type_table = Table("users", {**USERS.columns, "user_id": "string"})
    users = [
        ("1", "", *USER_ANN[2:]),
        ("1", *USER_ANN[1:]),
        (None, None, *USER_ANN[2:]),
    ]
    write_rows(tmp_path / "stored_users.parquet", wrong_type_table, users)
    failed_checks_df = check_warehouse(spark, str(tmp_path)).filter("violations > 0")
    expected = [
        ("key", "user_id", 3, 2),
        ("required", "first_name", 3, 1),
        ("type", "user_id", 3, 1),
    ]
    assert_rows(failed_checks_df, [("users", *check) for check in expected])
    assert sum("fails the" in message for message in caplog.messages) == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///scratch"
    assert scratch.scratch_root(cluster_session) == "hdfs:///scratch"


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(1), "kept")
    with scratch.scratch_scope():
        scoped_files = scratch.materialize(spark.range(1), "gone").inputFiles()
    assert not any(Path(file.removeprefix("file:")).exists() for file in scoped_files)
    assert unscoped_df.count() == 1
