"""Test that appending a large batch shuffles few rows for joins and few bytes per row for the write."""

from datetime import datetime

import pytest
from pyspark.sql.functions import xxhash64

from playmart.operators.codes import rebalance
from playmart.operators.sieve import BloomFilter
from playmart.plans.incremental import append_new_plays
from playmart.schema import ARTISTS, LOG_EVENTS, SONGPLAYS, SONGS
from tests.builders import make_df, with_source_position, make_play, write_rows
from tests.compare import assert_rows
from tests.plans import measure_shuffle_bytes, count_shuffled_rows_with_column

pytestmark = pytest.mark.usefixtures("small_broadcasts")


def run_append_new_plays(spark, folder, events, stored_facts=(), songs=()):
    write_rows(
        folder / "log_events.parquet",
        LOG_EVENTS,
        with_source_position("a.json", events),
    )
    for table, rows in {
        SONGPLAYS: stored_facts,
        SONGS: songs,
        ARTISTS: [{"artist_id": "AR1", "name": "Birch"}],
    }.items():
        write_rows(folder / f"stored_{table.name}.parquet", table, rows)
    return append_new_plays(spark, str(folder))


def test_plays_of_unknown_songs_skip_join_shuffle(spark, tmp_path, written):
    songs = [(f"SO{n}", f"Song {n}", "AR1", 2020, 300.0) for n in range(1000)]
    events = [
        make_play(
            sessionId=n, song=f"Demo {n}", artist=f"Band {n}" if n % 2 else "Birch"
        )
        for n in range(2000)
    ]
    events += [
        make_play(sessionId=-1, song="Song 1"),
        make_play(sessionId=-2, song="Song 2", artist="Band 1"),
    ]
    expected = [(str(n), None, None if n % 2 else "AR1") for n in range(2000)]
    expected += [("-1", "SO1", "AR1"), ("-2", "SO2", None)]
    assert_rows(
        run_append_new_plays(spark, tmp_path, events, songs=songs).select(
            "session_id", "song_id", "artist_id"
        ),
        expected,
    )
    assert count_shuffled_rows_with_column("user_agent", written) <= len(expected) + 50


def test_unique_plays_skip_dedup_shuffle_when_duplicates_exceed_broadcast_limit(
    spark, tmp_path, written
):
    start_time = datetime(2025, 1, 6, 10)
    stored_facts = [
        {"songplay_id": n, "start_time": start_time, "user_id": 1, "session_id": str(n)}
        for n in range(1000)
    ]
    events = [make_play(sessionId=n) for n in [*range(8000), None]]
    events += [make_play(sessionId=n, level="paid") for n in [*range(1000, 2000), None]]
    expected = [(None, "free"), *((str(n), "free") for n in range(1000, 8000))]
    assert_rows(
        run_append_new_plays(spark, tmp_path, events, stored_facts).select(
            "session_id", "level"
        ),
        expected,
    )
    assert (
        count_shuffled_rows_with_column("user_agent", written)
        <= len(expected) + 3001 + 100
    )


def test_frequent_strings_are_not_shuffled_with_every_fact_row(
    spark, tmp_path, written
):
    string_pairs = [
        (f"Town {n % 3}".ljust(200, "t"), f"Browser {n % 5}".ljust(200, "b"))
        for n in range(2000)
    ]
    events = [
        make_play(sessionId=n, location=location, userAgent=user_agent)
        for n, (location, user_agent) in enumerate(string_pairs)
    ]
    facts_df = run_append_new_plays(spark, tmp_path, events).select(
        "session_id", "location", "user_agent"
    )
    assert_rows(facts_df, [(str(n), *pair) for n, pair in enumerate(string_pairs)])
    assert measure_shuffle_bytes(written[-1]) < 200 * len(string_pairs)


def test_rebalance_preserves_dictionary_encoded_and_unencoded_strings(spark):
    texts = [None, "", " ", "a", "a ", "A", "🎵", "x" * 300] * 20 + [
        f"rare {n}" for n in range(500)
    ]
    rows = [(n % 7, text, texts[-n]) for n, text in enumerate(texts)]
    assert_rows(
        rebalance(
            make_df(spark, "key int, one string, other string", rows),
            "key",
            ["one", "other"],
        ),
        rows,
    )


@pytest.mark.parametrize(
    ("keys", "most_strays"), [(0, 0), (4000, 100), (30_000, 5000), (100_000, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_load(spark, keys, most_strays):
    bloom_filter = BloomFilter(spark.range(keys), xxhash64("id"))
    positives_df = bloom_filter.flag(
        spark.range(-10_000, keys), xxhash64("id"), "passes"
    ).filter("passes")
    assert positives_df.filter("id >= 0").count() == keys
    assert positives_df.filter("id < 0").count() <= most_strays
