import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from playmart.llm.jobs import shuffled_shards
from playmart.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_same_rows,
    make_df,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=3)
    permuted_df = spark.range(size).select(
        "id", permutation.apply(col("id")).alias("place")
    )
    rows = permuted_df.withColumn("back", permutation.invert(col("place"))).collect()
    assert sorted(row.place for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_shuffle_order_is_uncorrelated_seeded_and_independent_of_partitioning(spark):
    def get_positions(n_partitions: int, seed: int) -> list[int]:
        docs_df = spark.range(2000).toDF("doc_id").repartition(n_partitions)
        return [
            row.slot * 7 + row.shard
            for row in sorted(assign_shards(docs_df, 7, seed=seed).collect())
        ]

    positions = get_positions(1, 0)
    assert positions == get_positions(5, 0) != get_positions(5, 1)
    assert abs(np.corrcoef(positions, range(2000))[0, 1]) < 0.1
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.1


@pytest.mark.usefixtures("as_if_large")
def test_assigns_slots_to_edge_cases_without_python_udfs_or_windows(spark, written):
    sharded_df = assign_shards(
        with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS)), 4
    )
    assert_same_rows(sharded_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_same_rows(
        sharded_df.select("slot", "shard"),
        [divmod(position, 4) for position in range(len(EDGE_CASE_ROWS))],
    )
    assert_passed_through(sharded_df, "shard", "slot")
    plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in [*written, sharded_df]
    )
    assert not any(node in plans for node in ("Python", "Arrow", "Window"))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_df(spark, []), 4).collect() == []


@pytest.mark.usefixtures("as_if_large")
def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_job_distributes_all_documents_evenly_across_shards(spark, small_dir):
    result_df = shuffled_shards(spark, small_dir)
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_docs
    ]
    assert_same_rows(
        result_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    counts = Counter(row.shard for row in result_df.collect())
    assert (
        set(counts) == set(range(40))
        and max(counts.values()) - min(counts.values()) <= 1
    )
