"""Test that core job query plans avoid unnecessary reads and shuffles."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, rank

from playmart.jobs import JOBS
from tests.plans import plan_of, find_plan_antipatterns

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_plan_check_detects_unpartitioned_window_and_missing_join_key(spark):
    df = spark.range(0, 9, numPartitions=2)
    assert find_plan_antipatterns(df.select(rank().over(Window.orderBy("id")))) == [
        "a window over a whole table"
    ]
    assert find_plan_antipatterns(
        df.join(df.toDF("more"), col("id") < col("more"))
    ) == ["a join without a key"]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stage_plays", 0),
        ("resolved_plays_preview", 0),
        ("dim_songs", 1),
        ("dim_users", 1),
        ("dim_time", 1),
        ("users_by_event_time", 1),
        ("dim_artists", 2),
        ("catalog_changes", 2),
        ("busiest_hours", 3),
        ("top_users", 3),
    ],
)
def test_number_of_shuffles(spark, small_dir, name, shuffles):
    assert plan_of(JOBS[name](spark, small_dir)).count("Exchange ") == shuffles


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = plan_of(JOBS["dim_time"](spark, small_dir), "formatted")
    assert "EqualTo(page,NextSong)" in plan
    assert "LessThanOrEqual(ts,4102444799999)" in plan
    assert "ReadSchema: struct<page:string,ts:bigint,userId:string>" in plan


@pytest.mark.parametrize(
    "name",
    ["top_users", "busiest_hours", "resolved_plays_preview", "dimension_preview"],
)
def test_top_n_queries_avoid_global_sort(spark, small_dir, name):
    assert "TakeOrderedAndProject" in plan_of(JOBS[name](spark, small_dir))
