"""Compare approximate aggregations with exact results, including on inputs that exceed sketch capacity."""

from datetime import date

import pytest
from pyspark.sql.functions import col, floor, lit, when

from playmart.functions.times import DAY
from playmart.reports import estimates
from tests.compare import SQL, assert_rows, connect_duckdb, collect_sorted_rows


def test_small_counts_are_exact_including_empty_strings(spark, awkward_dir):
    with connect_duckdb(awkward_dir) as connection:
        connection.sql(SQL["valid_plays"]).create_view("plays")
        artist_counts = connection.sql("""
            SELECT artist, count(*), count(DISTINCT user_id), count(DISTINCT song)
            FROM plays WHERE artist IS NOT NULL GROUP BY artist""")
        assert_rows(
            estimates.approx_artist_listeners(spark, awkward_dir),
            artist_counts.fetchall(),
        )
        daily_counts = connection.sql("""
            SELECT day, level, count(*) FILTER (start_time::DATE = day),
                   count(DISTINCT user_id) FILTER (start_time::DATE > day - 7), count(DISTINCT user_id)
            FROM (SELECT DISTINCT start_time::DATE AS day, level FROM plays) JOIN plays USING (level)
            WHERE start_time::DATE BETWEEN day - 27 AND day GROUP BY day, level""")
        assert_rows(
            estimates.approx_rolling_listeners(spark, awkward_dir),
            daily_counts.fetchall(),
        )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    # Each of 30 days has 20,000 listeners, of whom 5,000 are new.
    day = floor(col("id") / 20_000)
    plays_df = spark.range(30 * 20_000).select(
        (day * DAY).alias("ts"),
        (day * 5_000 + col("id") % 20_000).alias("user_id"),
        *(lit("x").alias(name) for name in ("level", "artist", "song")),
    )
    duplicated_df = plays_df.union(plays_df.filter("user_id % 3 = 0")).repartition(5)

    reach = collect_sorted_rows(estimates.artist_reach(plays_df), "listeners", "songs")
    assert reach == [(pytest.approx(165_000, rel=0.03), 1)]
    assert (
        collect_sorted_rows(estimates.artist_reach(duplicated_df), "listeners", "songs")
        == reach
    )

    for row in estimates.rolling_listeners(
        estimates.daily_audience_sketches(plays_df)
    ).collect():
        prior_days = (row.day - date(1970, 1, 1)).days
        assert row.listeners_7d == pytest.approx(
            20_000 + 5_000 * min(prior_days, 6), rel=0.03
        )
        assert row.listeners_28d == pytest.approx(
            20_000 + 5_000 * min(prior_days, 27), rel=0.03
        )


def test_quantiles_are_observed_durations_within_rank_error(spark, large_dir):
    with connect_duckdb(large_dir) as connection:
        weeks = connection.sql(f"""
            SELECT week, list(seconds) FROM (
                SELECT date_trunc('week', epoch_ms(min(ts)))::DATE AS week, (max(ts) - min(ts)) / 1000 AS seconds
                FROM ({SQL["timed_events"]}) WHERE sessionId IS NOT NULL GROUP BY sessionId)
            GROUP BY week""")
        durations_by_week = dict(weeks.fetchall())
    rows = estimates.approx_session_quantiles(spark, large_dir).collect()
    assert {row.week_start: row.sessions for row in rows} == {
        week: len(durations) for week, durations in durations_by_week.items()
    }
    for row in rows:
        durations = durations_by_week[row.week_start]
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in durations
            assert sum(seconds <= row[name] for seconds in durations) >= (
                quantile - 0.005
            ) * len(durations)
            assert sum(seconds < row[name] for seconds in durations) <= (
                quantile + 0.005
            ) * len(durations)


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    # Three songs account for a third, 0.2% and 0.05% of 200,000 plays; all others are played once.
    row_id = col("id")
    song = (
        when(row_id % 500 == 0, "")
        .when(row_id % 2000 == 1, "minor")
        .when(row_id % 3 == 0, 'a "hit" 🎵')
        .otherwise(row_id.cast("string"))
    )
    events_df = spark.range(200_000, numPartitions=3).select(
        lit("NextSong").alias("page"), lit("Ash").alias("artist"), song.alias("song")
    )
    exact_counts = dict(
        events_df.groupBy("song").count().filter("count >= 400").collect()
    )
    assert len(exact_counts) == 2
    assert dict(
        estimates.estimate_frequent_songs(events_df).select("song", "plays").collect()
    ) == pytest.approx(exact_counts, abs=70)
    assert (
        estimates.estimate_frequent_songs(events_df.filter("song IS NULL")).collect()
        == []
    )
