"""Streaming event-time aggregations. Events can arrive weeks late and must still count, so none are dropped."""

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    timestamp_add,
)
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import has_valid_time, is_play
from playmart.functions.nulls import all_present
from playmart.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_millis,
    floor_to,
    utc_day,
    utc_time,
)
from playmart.operators.joins import narrowed_to
from playmart.operators.keyed import upsert_by_key, top_per_key
from playmart.schema import Table
from playmart.scratch import materialize
from playmart.star.plays import valid_plays
from playmart.streaming.arrivals import stream_events
from playmart.streaming.sink import stream_into
from playmart.warehouse.exports import create_shallow_clone
from playmart.warehouse.store import Transaction, Warehouse

CHART_REFRESH_INTERVAL = 6 * HOUR
CHART_TOP_N = 5
SESSION_GAP = 30 * MINUTE

# Target number of count rows per chart aggregation task, since a task holds each row once per window.
COUNTS_PER_TASK = 100_000

_SONG_KEY = ("artist", "song")

# Manifest metadata key for the mapping from each session end date to the earliest start date of its sessions.
_SESSION_STARTS = "session starts"

HOURLY_PLAYS = Table(
    "hourly_plays",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "plays": "bigint",
        "seconds": "double",
    },
    key=("hour_start", "level"),
)
# Play counts per song and chart refresh interval. Each micro-batch appends its own partial counts.
SONG_COUNTS = Table(
    "song_counts",
    {
        "slot_start": "timestamp_ntz",
        "artist": "string",
        "song": "string",
        "plays": "bigint",
    },
    day="CAST(slot_start AS DATE)",
)
TRENDING_SONGS = Table(
    "trending_songs",
    {
        "period_start": "timestamp_ntz",
        "position": "int",
        "artist": "string",
        "song": "string",
        "plays": "bigint",
    },
    key=("period_start", "position"),
    day="CAST(period_start AS DATE)",
)
LISTENING_SESSIONS = Table(
    "listening_sessions",
    {
        "user_id": "bigint",
        "started": "timestamp_ntz",
        "ended": "timestamp_ntz",
        "plays": "bigint",
    },
    key=("user_id", "started"),
    day="CAST(ended AS DATE)",
)


def _update_hourly_plays(change: Transaction, totals: DataFrame) -> None:
    merged_totals = upsert_by_key(change.read(HOURLY_PLAYS), totals, HOURLY_PLAYS.key)
    change.replace(HOURLY_PLAYS, merged_totals, distinct_keys=True)


def follow_hourly_plays(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain play counts and seconds played per hour and tier in ``HOURLY_PLAYS``.

    The state store has one row per hour and tier, so it grows with the time range rather than event volume.
    """
    totals = (
        events.filter(is_play() & has_valid_time())
        .groupBy(floor_to(col("ts"), HOUR).alias("hour_start"), "level")
        .agg(
            count("*").alias("plays"),
            coalesce(F.sum("length"), lit(0.0)).alias("seconds"),
        )
        .withColumn("hour_start", utc_time(col("hour_start")))
    )
    return stream_into(
        warehouse,
        HOURLY_PLAYS.name,
        totals,
        _update_hourly_plays,
        output_mode="update",
        interval=interval,
    )


def _with_adjacent_days(days: Iterable[str], offset: int) -> set[str]:
    return {
        str(date.fromisoformat(day) + timedelta(days=shift))
        for day in days
        for shift in (0, offset)
    }


def _chart(totals: DataFrame) -> DataFrame:
    return top_per_key(
        totals, ["period_start"], [desc("plays"), *_SONG_KEY], CHART_TOP_N
    )


def _update_charts(change: Transaction, plays: DataFrame) -> None:
    """Append the batch's play counts and update the affected charts.

    Counts only increase, so only songs in the batch can enter a chart and need to be re-aggregated.
    """
    slot_start = utc_time(floor_to(col("ts"), CHART_REFRESH_INTERVAL)).alias(
        "slot_start"
    )
    write_stats = change.append(
        SONG_COUNTS,
        plays.groupBy(slot_start, *_SONG_KEY).agg(count("*").alias("plays")),
    )
    _, new_counts = change.split_against(change.base, SONG_COUNTS)

    # A play falls in windows starting on the same or previous day, and each window can extend into the next day.
    chart_days = _with_adjacent_days(write_stats.sections, -1)
    old_counts = narrowed_to(
        change.base.read(SONG_COUNTS, _with_adjacent_days(chart_days, 1)),
        new_counts,
        _SONG_KEY,
    )
    window_starts = (
        timestamp_add("MILLISECOND", lit(-offset), "slot_start")
        for offset in range(0, DAY, CHART_REFRESH_INTERVAL)
    )
    num_partitions = (old_counts.count() + write_stats.rows) // COUNTS_PER_TASK + 1
    # Repartition by song before exploding, so each row is shuffled once rather than for each of its four windows.
    updated_totals = (
        old_counts.union(new_counts)
        .repartition(num_partitions, *_SONG_KEY)
        .withColumn("period_start", explode(array(*window_starts)))
        .filter(change.in_sections(TRENDING_SONGS, chart_days))
        .groupBy("period_start", *_SONG_KEY)
        .agg(F.sum("plays").alias("plays"))
    )
    candidates = upsert_by_key(
        change.read(TRENDING_SONGS, chart_days),
        _chart(updated_totals),
        ["period_start", *_SONG_KEY],
    )
    change.drop_sections(TRENDING_SONGS, chart_days)
    change.append(TRENDING_SONGS, _chart(candidates), distinct_keys=True)


def follow_trending_songs(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the top songs per 24-hour sliding window in ``TRENDING_SONGS``.

    Windows start at 00:00, 06:00, 12:00 and 18:00 UTC. Per-song counts are kept in a table rather than the
    state store, and only the charts for affected days are recomputed.
    """
    plays = events.filter(
        is_play() & has_valid_time() & all_present("artist", "song")
    ).select("ts", "artist", "song")
    return stream_into(
        warehouse, TRENDING_SONGS.name, plays, _update_charts, interval=interval
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each user's time spans (in milliseconds) that overlap or are at most ``SESSION_GAP`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started", "ended")
    max_previous_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_pause", col("started") - max_previous_end > SESSION_GAP)
        .withColumn("session_no", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("plays").alias("plays"),
        )
    )


def _read_stored_sessions(change: Transaction, days: Collection[str]) -> DataFrame:
    millis_columns = {name: epoch_millis(col(name)) for name in ("started", "ended")}
    return change.read(LISTENING_SESSIONS, days).withColumns(millis_columns)


def _find_affected_days(change: Transaction, spans: DataFrame) -> list[str]:
    """List the date partitions containing stored sessions that the spans may extend."""
    if not change.parts(LISTENING_SESSIONS):
        return []
    play_days = [
        day.isoformat()
        for (day,) in spans.select(utc_day(col("started"))).distinct().collect()
    ]
    nearby_days = sorted(
        _with_adjacent_days(play_days, -1) | _with_adjacent_days(play_days, 1)
    )
    earliest_starts = change.manifest.notes[_SESSION_STARTS]
    candidate_days = [
        end
        for end, start in earliest_starts.items()
        if bisect_left(nearby_days, start) < bisect_right(nearby_days, end)
    ]
    stored = _read_stored_sessions(change, candidate_days)
    bounds = spans.groupBy(
        col("user_id").alias("listener"), utc_day(col("started"))
    ).agg(
        (F.min("started") - SESSION_GAP).alias("since"),
        (F.max("ended") + SESSION_GAP).alias("until"),
    )
    affected = stored.join(
        bounds,
        expr("user_id = listener AND ended >= since AND started <= until"),
        "left_semi",
    )
    return [
        day.isoformat()
        for (day,) in affected.select(utc_day(col("ended"))).distinct().collect()
    ]


def _update_sessions(change: Transaction, plays: DataFrame) -> None:
    """Merge plays into the stored sessions, rewriting only the affected date partitions.

    Plays in the same ``SESSION_GAP`` time bucket always share a session, so they are pre-aggregated into one
    span. This limits skew: a user contributes at most one span and one stored session per half hour to the
    merge. Sessions of users who are not in the batch bypass the merge.
    """
    spans = (
        plays.groupBy("user_id", floor_to(col("ts"), SESSION_GAP))
        .agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            count("*").alias("plays"),
        )
        .select(*LISTENING_SESSIONS.columns)
    )
    spans = materialize(spans, "spans")
    days = _find_affected_days(change, spans)
    stored = _read_stored_sessions(change, days)
    batch_users = spans.select("user_id").distinct()
    merged = merge_spans(
        stored.join(batch_users, "user_id", "left_semi").union(spans)
    ).select(*stored.columns)
    sessions = merged.union(stored.join(batch_users, "user_id", "left_anti"))
    timestamp_columns = {name: utc_time(col(name)) for name in ("started", "ended")}
    change.drop_sections(LISTENING_SESSIONS, days)
    change.append(
        LISTENING_SESSIONS, sessions.withColumns(timestamp_columns), distinct_keys=True
    )

    _, written_sessions = change.split_against(change.base, LISTENING_SESSIONS)
    earliest_starts = change.manifest.notes.setdefault(_SESSION_STARTS, {})
    for row in (
        written_sessions.groupBy(expr(LISTENING_SESSIONS.day))
        .agg(F.min("started").cast("date"))
        .collect()
    ):
        end_day, start_day = map(str, row)
        earliest_starts[end_day] = min(
            start_day, earliest_starts.get(end_day, start_day)
        )


def follow_listening_sessions(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each user's plays into ``LISTENING_SESSIONS``, splitting on gaps of over 30 minutes."""
    plays = valid_plays(events).select("user_id", "ts")
    return stream_into(
        warehouse, LISTENING_SESSIONS.name, plays, _update_sessions, interval=interval
    )


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return hourly play totals per tier."""
    warehouse = create_shallow_clone(spark, data_dir)
    follow_hourly_plays(warehouse, stream_events(spark, data_dir)).awaitTermination()
    return warehouse.snapshot().read(HOURLY_PLAYS)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the top songs per 24-hour sliding window."""
    warehouse = create_shallow_clone(spark, data_dir)
    follow_trending_songs(warehouse, stream_events(spark, data_dir)).awaitTermination()
    return warehouse.snapshot().read(TRENDING_SONGS)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return all listening sessions, including open ones."""
    warehouse = create_shallow_clone(spark, data_dir)
    follow_listening_sessions(
        warehouse, stream_events(spark, data_dir)
    ).awaitTermination()
    return warehouse.snapshot().read(LISTENING_SESSIONS)
