"""Test generic operators against plain Python references, using their large-data execution plans."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, groupby, product
from random import Random

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from playmart.operators.baskets import frequent_pairs
from playmart.operators.joins import HotKeys, narrowed_to, skew_join
from playmart.operators.keyed import (
    diff_rows,
    deduplicate_new_keys,
    upsert_by_key,
    union_all,
)
from playmart.operators.ordered import (
    collapse_consecutive_runs,
    with_preceding_max,
    with_lead_values,
    with_running_total,
    with_sequential_id,
)
from playmart.operators.similarity import edit_distance_join, find_similar_sets
from playmart.scratch import materialize
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def timeline() -> list[tuple[str, int, int]]:
    """Return sorted (key, unique time, value) rows with one hot key that spans many range partitions."""
    rng = Random(1)
    return sorted(
        (rng.choice("ammmmmmz"), ts, rng.choice([0, 0, 0, 0, 5])) for ts in range(400)
    )


def group_by_key(timeline):
    return [list(rows) for _, rows in groupby(timeline, key=lambda row: row[0])]


def create_timeline_df(spark, timeline):
    return make_df(spark, "key string, at bigint, value bigint", timeline).repartition(
        3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    df = make_df(
        spark,
        "key bigint, size int",
        [(key, size) for size, key in enumerate([1, 1, None, 2, 3] * 20)],
    )
    lookup_df = make_df(
        spark, "key int, most int", [(1, 10), (1, 60), (2, 0), (None, 99), (4, 99)]
    )
    condition = col("size") <= col("most")
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"),
        (col("key") == col("other")) & condition,
        how,
    )
    assert collect_sorted_rows(
        skew_join(df, lookup_df, ["key"], how, where=condition)
    ) == collect_sorted_rows(expected_df.drop("other"))


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_join_distributes_hot_key_across_partitions(spark, hot_key):
    df = spark.range(8000).withColumn(
        "key", when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
    )
    joined_df = skew_join(
        df, spark.range(8000).select(col("id").alias("key")), ["key"], "left"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 8000 / 4


def test_hot_key_detection_accounts_for_join_fanout(spark):
    keys_df = spark.range(4000).select(
        when(col("id") < 100, -1).otherwise(col("id")).alias("key")
    )
    assert not HotKeys.count(keys_df, ["key"]).pieces
    assert len(HotKeys.count(keys_df, ["key"], partners=keys_df).pieces) == 1


def test_skew_join_distributes_high_fanout_key_across_partitions(spark):
    df = spark.range(4000).withColumn(
        "key", when(col("id") < 100, -1).otherwise(col("id"))
    )
    lookup_df = spark.range(2000).select(
        lit(-1).cast("bigint").alias("key"), col("id").alias("partner")
    )
    joined_df = skew_join(
        df, materialize(lookup_df, "lookup"), ["key"], "left", fans_out=True
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100 * 2000 + 3900
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_large_table_is_prefiltered_only_when_batch_is_broadcastable(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    stored_df = spark.range(100_000)
    assert_rows(narrowed_to(stored_df, spark.range(-2, 2), ["id"]), [(0,), (1,)])
    assert narrowed_to(stored_df, spark.range(50_000), ["id"]) is stored_df


def test_sequential_ids_have_no_gaps_across_uneven_and_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).filter(
        "id % 7 != 0 AND id NOT BETWEEN 0 AND 19 AND id DIV 10 != 5"
    )
    numbered_df = with_sequential_id(df, "number", after=2**40)
    assert sorted(row.number for row in numbered_df.collect()) == list(
        range(2**40 + 1, 2**40 + 1 + df.count())
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        numbered_df.repartition(3)
    )


def test_running_total_spans_partitions(spark, timeline):
    expected = [
        (*row, total)
        for rows in group_by_key(timeline)
        for row, total in zip(rows, accumulate(row[2] for row in rows))
    ]
    assert_rows(
        with_running_total(
            create_timeline_df(spark, timeline), ["key"], ["at"], col("value"), "total"
        ),
        expected,
    )


def test_preceding_max_spans_partitions(spark):
    values = Random(2).sample(range(-500, 500), 200)
    expected = [
        (index, value, max(values[:index], default=None))
        for index, value in enumerate(values)
    ]
    df = make_df(spark, "at bigint, value bigint", enumerate(values))
    assert_rows(with_preceding_max(df, ["at"], "value", "most"), expected)


@pytest.mark.parametrize(("steps", "period"), [(1, 12), (3, 12), (3, 10_000)])
def test_lead_values_span_periods(spark, timeline, steps, period):
    result_df = with_lead_values(
        create_timeline_df(spark, timeline),
        ["key"],
        ["at"],
        floor(col("at") / period),
        ["at"],
        steps,
    )
    expected = [
        (
            row[1],
            ([lead_row[1] for lead_row in rows[index + 1 :]] + [None] * steps)[:steps],
        )
        for rows in group_by_key(timeline)
        for index, row in enumerate(rows)
    ]
    assert_rows(result_df.select("at", col("following.at").alias("later")), expected)


def test_consecutive_runs_collapse_across_partitions(spark, timeline):
    timeline = [
        (key, ts, 0 if 100 < ts < 300 else value) for key, ts, value in timeline
    ]
    expected = []
    for rows in group_by_key(timeline):
        for run_no, (value, run) in enumerate(
            groupby(rows, key=lambda row: row[2]), start=1
        ):
            first, *rest = run
            expected.append((first[0], run_no, value, first[1], 1 + len(rest)))
    assert_rows(
        collapse_consecutive_runs(
            create_timeline_df(spark, timeline), ["key"], ["at"], "value"
        ),
        expected,
    )


def test_deduplicate_and_upsert_treat_null_keys_as_equal(spark):
    stored_df = make_df(spark, "key string, at int", [(None, 0), ("a", 0)])
    incoming_df = make_df(spark, "key string, at int", [(None, 1), ("b", 3), ("b", 2)])
    assert_rows(
        deduplicate_new_keys(incoming_df, stored_df, ["key"], ["at"]), [("b", 2)]
    )
    assert_rows(
        upsert_by_key(stored_df, incoming_df.filter("at < 3"), ["key"]),
        [(None, 1), ("a", 0), ("b", 2)],
    )


def test_diff_rows_reports_differences_on_both_sides(spark):
    left_df = make_df(spark, "key string", [(None,), ("a",), ("a",), ("b",)])
    right_df = make_df(spark, "key string", [(None,), ("a",), ("c",)])
    assert_rows(diff_rows(left_df, right_df), [("a", 1), ("b", 1), ("c", -1)])


def test_union_aligns_columns_by_name(spark):
    union_df = union_all(
        [
            make_df(spark, "a int, b int", [(1, 2)]),
            make_df(spark, "c int, a int", [(3, 4)]),
        ]
    )
    assert_rows(union_df, [(1, 2, None), (4, None, 3)])


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_max_distance(spark, edits):
    rng = Random(3)
    left, right = (
        {"".join(rng.choices("aé🎵", k=rng.randint(0, 9))) for _ in range(200)}
        for _ in range(2)
    )
    result_df = edit_distance_join(
        make_df(
            spark, "key int, asked string", [(1, text) for text in left] + [(2, "a")]
        ),
        make_df(spark, "key int, known string", [(1, text) for text in right]),
        ["key"],
        ("asked", "known"),
        edits,
    )
    pair_distances = [(1, a, b, edit_distance(a, b)) for a, b in product(left, right)]
    assert_rows(
        result_df.distinct(), [pair for pair in pair_distances if pair[-1] <= edits]
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10)])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, threshold
):
    rng = Random(4)
    sets = [{0, *rng.sample(range(14), rng.randint(1, 10))} for _ in range(60)]
    sets += [sets[0], set(range(200)), set(range(60, 240)), set(range(100))]
    members_df = make_df(
        spark,
        "owner bigint, item bigint",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
    )
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3 and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert_rows(find_similar_sets(members_df, threshold, min_size=3), expected)


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_frequent_pairs_are_counted_exactly(spark, min_baskets):
    rng = Random(5)
    baskets = [set(rng.sample(range(30), rng.randint(1, 7))) for _ in range(60)]
    baskets += [set(range(40)), set(range(5, 45)), set(range(0, 40, 2))]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows(
        frequent_pairs(
            make_df(spark, "basket bigint, item bigint", basket_items * 2), min_baskets
        ),
        expected,
    )


def test_large_baskets_are_counted_without_generating_all_pairs(spark):
    # Generating all pairs for either large basket would produce five billion rows.
    large_baskets_df = spark.range(200_000).select(
        (col("id") % 2).alias("basket"), floor(col("id") / 2).alias("item")
    )
    single_item_baskets_df = spark.range(100_000).select(col("id") + 3, "id")
    basket_items_df = large_baskets_df.union(single_item_baskets_df).union(
        make_df(spark, "basket bigint, item bigint", [(2, 10), (2, 20)])
    )
    assert collect_sorted_rows(
        frequent_pairs(basket_items_df, 3), "item_a", "item_b", "together"
    ) == [(10, 20, 3)]
