"""Compare the models with exact solutions, or with simple baselines on holdout data."""

from collections import Counter
from datetime import date, datetime
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from playmart.functions.times import HOUR, midnight_millis
from playmart.models import artists, forecast, propensity, recommend, segments
from playmart.schema import LOG_EVENTS, SONGPLAYS
from playmart.sources.tables import read_table
from tests.builders import make_df, with_source_position, to_epoch_millis, make_play
from tests.compare import SQL, assert_rows, connect_duckdb, collect_sorted_rows
from tests.test_graph import compute_exact_page_rank

CUTOFF = midnight_millis(propensity.DEFAULT_CUTOFF)
FEATURE_WINDOW_FILTER = f"ts BETWEEN {CUTOFF} - 28 * 86400000::BIGINT AND {CUTOFF} - 1"
LABEL_WINDOW_FILTER = f"ts BETWEEN {CUTOFF} AND {CUTOFF} + 14 * 86400000 - 1"


def run_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_flow_rank_matches_exact_page_rank_of_artist_transitions(spark, awkward_dir):
    facts = run_query(
        awkward_dir,
        """SELECT user_id || ' ' || session_id AS session, start_time, artist_id FROM stored_songplays
           WHERE session_id IS NOT NULL AND artist_id IS NOT NULL ORDER BY session, start_time, songplay_id""",
    )
    transitions = Counter(
        (a[2], b[2])
        for a, b in pairwise(facts)
        if a[0] == b[0] and a[1] != b[1] and a[2] != b[2]
    )
    rows = artists.artist_flow_rank(spark, awkward_dir).collect()
    expected = compute_exact_page_rank(sorted({fact[2] for fact in facts}), transitions)
    assert {row.artist_id: row.score for row in rows} == pytest.approx(
        expected, rel=1e-3
    )
    for row in rows:
        assert row.moves_out == sum(
            count
            for (source, _), count in transitions.items()
            if source == row.artist_id
        )
        assert row.moves_in == sum(
            count
            for (_, target), count in transitions.items()
            if target == row.artist_id
        )


def test_each_artist_has_one_community_labeled_by_member_with_most_listeners(
    spark, awkward_dir
):
    result = to_pandas(artists.artist_communities(spark, awkward_dir))
    listeners_sql = "SELECT artist_id, count(DISTINCT user_id) FROM stored_songplays WHERE artist_id NOTNULL GROUP BY 1"
    assert sorted(zip(result.artist_id, result.listeners)) == sorted(
        run_query(awkward_dir, listeners_sql)
    )
    for community_id, members in result.sort_values(
        ["listeners", "artist_id"], ascending=[False, True]
    ).groupby("community_id"):
        assert members.artist_id.iloc[0] == community_id
        assert set(members.community_size) == {len(members)}


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_dir):
    pairs_sql = "SELECT DISTINCT user_id, artist_id FROM stored_songplays WHERE artist_id NOTNULL AND start_time"
    history, holdout = (
        set(run_query(large_dir, f"{pairs_sql} {op} '2024-12-16'"))
        for op in ("<", ">=")
    )
    users = {user for user, _ in history}
    listener_counts = Counter(artist for _, artist in history)
    ranked_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline = [
        [(user, artist) for artist in ranked_artists if (user, artist) not in history][
            :10
        ]
        for user in users
    ]

    result = to_pandas(recommend.recommend_artists(spark, large_dir)).sort_values(
        ["user_id", "position"]
    )
    recommended = set(zip(result.user_id, result.artist_id))
    assert len(recommended) == len(result) == 10 * len(users)
    assert not recommended & history
    assert (result.groupby("user_id").score.diff().dropna() <= 0).all()
    assert len(recommended & holdout) > 2 * sum(
        pair in holdout for top_pairs in baseline for pair in top_pairs
    )


def test_recommendations_match_brute_force_ranking_of_unplayed_artists(
    spark, small_dir
):
    facts_df = spark.read.parquet(f"{small_dir}/stored_songplays.parquet")
    pairs_df = artists.get_user_artist_pairs(facts_df)
    artists_by_id = {
        row.artist_id: row
        for row in artists.detect_artist_communities(pairs_df).collect()
    }
    expected = []
    for user, played_artists in (
        to_pandas(pairs_df).groupby("owner")["item"].agg(set).items()
    ):
        community_counts = Counter(
            artists_by_id[artist].community_id for artist in played_artists
        )
        scores = {
            artist: row.listeners
            * (
                community_counts[row.community_id] / row.community_share
                + recommend.PRIOR_ARTISTS
            )
            for artist, row in artists_by_id.items()
            if artist not in played_artists
        }
        top_artists = sorted(scores, key=lambda artist: (-scores[artist], artist))[:10]
        expected += [
            (user, position, artist, scores[artist])
            for position, artist in enumerate(top_artists, start=1)
        ]
    assert_rows(recommend.suggest_artists(facts_df), expected)


def test_similar_songs_predict_next_song_better_than_popularity_baseline(
    spark, large_dir
):
    events_df = read_table(spark, large_dir, LOG_EVENTS)
    rows = recommend.find_similar_songs(events_df.where(col("ts") < CUTOFF)).collect()
    similar_pairs = {
        ((row.artist, row.song), (row.similar_artist, row.similar_song)) for row in rows
    }
    assert len(similar_pairs) == len(rows)
    assert all(song != similar_song for song, similar_song in similar_pairs)
    assert all(1 <= row.position <= 10 and 0 < row.similarity < 1 for row in rows)

    plays = run_query(
        large_dir,
        f"SELECT session_id, ts, (artist, song) FROM ({SQL['valid_plays']}) ORDER BY 1, 2",
    )
    top_songs = dict(
        Counter(song for _, ts, song in plays if ts < CUTOFF).most_common(10)
    )
    transitions = [
        (a[2], b[2])
        for a, b in pairwise(plays)
        if a[0] == b[0] and a[1] >= CUTOFF and a[2] != b[2]
    ]
    assert sum(pair in similar_pairs for pair in transitions) > sum(
        next_song in top_songs for _, next_song in transitions
    )


@pytest.mark.parametrize(
    ("predict", "outcome", "direction"),
    [
        (propensity.churn_risk, "churned", -1),
        (propensity.upgrade_chance, "upgraded", 1),
    ],
)
def test_predictions_beat_recent_plays_baseline_without_leakage(
    spark, large_dir, predict, outcome, direction
):
    events_df = read_table(spark, large_dir, LOG_EVENTS)
    result = to_pandas(predict(events_df, propensity.DEFAULT_CUTOFF)).set_index(
        "user_id"
    )
    labels = result[outcome]
    assert compute_roc_auc(labels, result.probability) > compute_roc_auc(
        labels, direction * result.recent_plays
    )
    assert result.probability.mean() == pytest.approx(labels.mean(), abs=0.05)

    pre_cutoff_result = to_pandas(
        predict(events_df.where(col("ts") < CUTOFF), propensity.DEFAULT_CUTOFF)
    ).set_index("user_id")
    assert pre_cutoff_result.probability.to_dict() == pytest.approx(
        result.probability.to_dict(), abs=1e-6
    )


def test_prediction_cohorts_and_labels_match_reference_sql(spark, awkward_dir):
    churn_sql = f"""
        SELECT user_id, count(*) FILTER ({FEATURE_WINDOW_FILTER}) AS recent, count(*) FILTER ({LABEL_WINDOW_FILTER}) = 0
        FROM ({SQL["valid_plays"]}) GROUP BY user_id HAVING recent > 0"""
    upgrade_sql = f"""
        SELECT user_id, count(*) FILTER ({FEATURE_WINDOW_FILTER} AND page = 'NextSong'),
               count(*) FILTER ({LABEL_WINDOW_FILTER} AND page = 'Submit Upgrade') > 0
        FROM ({SQL["timed_events"]}) WHERE user_id NOTNULL GROUP BY user_id
        HAVING last(level ORDER BY ts, file_path, line_no) FILTER (ts < {CUTOFF} AND level NOTNULL) = 'free'"""
    assert_rows(
        propensity.predict_churn(spark, awkward_dir).drop("probability"),
        run_query(awkward_dir, churn_sql),
    )
    assert_rows(
        propensity.predict_upgrade(spark, awkward_dir).drop("probability"),
        run_query(awkward_dir, upgrade_sql),
    )


def test_probability_defaults_to_half_without_training_data(spark):
    events_df = make_df(
        spark, LOG_EVENTS, with_source_position("a.json", [make_play(ts=CUTOFF - 1)])
    )
    assert_rows(
        propensity.churn_risk(events_df, propensity.DEFAULT_CUTOFF), [(1, 1, True, 0.5)]
    )


def test_segments_have_low_variance_and_assign_users_to_nearest_centroid(
    spark, large_dir
):
    result = to_pandas(segments.listener_segments(spark, large_dir))
    shares = result[list(segments.DAY_PARTS)]
    assert (
        len(result)
        == run_query(large_dir, "SELECT count(DISTINCT user_id) FROM stored_songplays")[
            0
        ][0]
    )
    assert np.allclose(shares.sum(axis=1), 1)
    assert set(result.segment) == {0, 1, 2, 3}
    distances = (
        (shares.to_numpy()[:, None] - shares.groupby(result.segment).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.99
    assert (
        distances[result.index, result.segment].sum()
        < 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    facts = [
        {"user_id": user, "start_time": datetime(2025, 1, 1, hour)}
        for user in (1, 2)
        for hour in (5, 6, 6, 23)
    ]
    result_df = segments.segment_listeners(make_df(spark, SONGPLAYS, facts))
    assert collect_sorted_rows(result_df.drop("user_id").distinct()) == [
        (0.25, 0.5, 0.0, 0.25, 0)
    ]


def test_forecast_beats_last_week_baseline_without_leakage(spark, large_dir):
    events_df = read_table(spark, large_dir, LOG_EVENTS)
    start_ms = midnight_millis(forecast.DEFAULT_WEEK)
    result = to_pandas(
        forecast.forecast_week(events_df, forecast.DEFAULT_WEEK)
    ).sort_values("hour_start")
    hourly_plays = dict(
        run_query(
            large_dir,
            "SELECT ts // 3600000, count(*) FROM log_events WHERE page = 'NextSong' GROUP BY 1",
        )
    )
    assert list(result.hour_start) == list(
        pd.date_range("2025-03-03", periods=168, freq="h")
    )
    assert [*result.last_week, *result.actual] == [
        hourly_plays.get(start_ms // HOUR + hour, 0) for hour in range(-168, 168)
    ]
    assert (result.forecast - result.actual).abs().mean() < 0.8 * (
        result.last_week - result.actual
    ).abs().mean()

    pre_cutoff_result = to_pandas(
        forecast.forecast_week(
            events_df.where(col("ts") < start_ms), forecast.DEFAULT_WEEK
        )
    )
    assert list(pre_cutoff_result.sort_values("hour_start").forecast) == pytest.approx(
        list(result.forecast)
    )


def test_forecast_follows_trend_and_ignores_outlier_timestamps(spark):
    # Over ten weeks, day n has 100 + n plays, all at noon. Two outlier plays have much earlier timestamps.
    first_noon = to_epoch_millis("2025-01-01 12:00")
    timestamps = [
        first_noon + day * 24 * HOUR for day in range(70) for _ in range(100 + day)
    ] + [0, first_noon - 240 * HOUR]
    events_df = make_df(
        spark, "page string, ts bigint", [("NextSong", ts) for ts in timestamps]
    )
    rows = (
        forecast.forecast_week(events_df, date(2025, 3, 12))
        .where("forecast > 1")
        .orderBy("hour_start")
        .collect()
    )
    assert [row.hour_start for row in rows] == [
        datetime(2025, 3, day, 12) for day in range(12, 19)
    ]
    assert [row.forecast for row in rows] == pytest.approx(
        list(range(170, 177)), rel=0.01
    )


@pytest.mark.parametrize("surge", [10, 30])
def test_forecast_is_robust_to_single_day_spike(spark, large_dir, surge):
    is_spike_day = col("ts").between(
        to_epoch_millis("2025-02-12"), to_epoch_millis("2025-02-13") - 1
    )
    copies = explode(sequence(lit(1), when(is_spike_day, surge).otherwise(1)))
    events_df = read_table(spark, large_dir, LOG_EVENTS).select("page", "ts", copies)
    result = to_pandas(forecast.forecast_week(events_df, forecast.DEFAULT_WEEK))
    assert (result.forecast - result.actual).abs().mean() < 0.8 * (
        result.last_week - result.actual
    ).abs().mean()
    assert result.forecast.min() > 0


def test_forecast_preserves_seasonality_of_low_traffic_weekday(spark):
    first_noon = to_epoch_millis("2025-01-01 12:00")
    timestamps = [
        first_noon + day * 24 * HOUR
        for day in range(35)
        for _ in range(400 - 3 * day if day % 7 else 4)
    ]
    events_df = make_df(
        spark, "page string, ts bigint", [("NextSong", ts) for ts in timestamps]
    )
    rows = (
        forecast.forecast_week(events_df, date(2025, 2, 5))
        .orderBy("hour_start")
        .collect()
    )
    assert rows[12].forecast == pytest.approx(4, rel=0.2)


def test_forecast_returns_zeros_for_empty_log(spark):
    result_df = forecast.forecast_week(
        make_df(spark, LOG_EVENTS, []), forecast.DEFAULT_WEEK
    )
    assert (
        collect_sorted_rows(result_df, "actual", "last_week", "forecast")
        == [(0, 0, 0.0)] * 168
    )
