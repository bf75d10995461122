"""Session reports from the event log: summaries, page transitions and skip rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from playmart.functions.events import has_valid_time, is_play, parse_user_id
from playmart.functions.nulls import all_present
from playmart.functions.times import HOUR, SECOND, floor_to, utc_time
from playmart.operators.keyed import first_per_key
from playmart.operators.ordered import with_lead_values
from playmart.operators.shares import with_share
from playmart.schema import SOURCE_POSITION_FIELDS, LOG_EVENTS
from playmart.sources.tables import read_table

# A song counts as skipped if the next one starts before this fraction of its duration has elapsed.
SKIP_THRESHOLD = 0.5


def session_events(events: DataFrame) -> DataFrame:
    """Filter to events with a session id and a valid timestamp, including logged-out events."""
    return events.filter(all_present("sessionId") & has_valid_time()).withColumnRenamed(
        "sessionId", "session_id"
    )


def session_plays(events: DataFrame, *columns: str) -> DataFrame:
    """Return plays with the given columns, deduplicated to the first in source order per session and timestamp."""
    plays = (
        session_events(events)
        .filter(is_play())
        .select("session_id", "ts", *columns, *SOURCE_POSITION_FIELDS)
    )
    return first_per_key(plays, ["session_id", "ts"], SOURCE_POSITION_FIELDS).drop(
        *SOURCE_POSITION_FIELDS
    )


def _count_item_gaps(events: DataFrame) -> DataFrame:
    """Count sequence gaps per session: ``itemInSession`` values whose predecessor is missing.

    Observed values and their expected predecessors are tracked in separate 64-bit bitmasks, which avoids
    sorting or collecting a list regardless of session length.
    """
    item = col("itemInSession")

    def to_bit(index: Column, is_seen: bool) -> Column:
        bit = call_function(
            "shiftleft", lit(1).cast("bigint"), (index % 64).cast("int")
        )
        return struct(
            shiftright(index, 6).alias("word"),
            bit.alias("bit"),
            lit(is_seen).alias("seen"),
        )

    seen_mask = bit_or(when(col("seen"), col("bit")).otherwise(0))
    expected_mask = bit_or(when(col("seen"), 0).otherwise(col("bit")))
    return (
        events.filter(item >= 0)
        .select(
            "session_id",
            inline(
                array(to_bit(item, True), to_bit(greatest(item - 1, lit(0)), False))
            ),
        )
        .groupBy("session_id", "word")
        .agg(bit_count(expected_mask.bitwiseAND(bitwise_not(seen_mask))).alias("gaps"))
        .groupBy("session_id")
        .agg(F.sum("gaps").alias("item_gaps"))
    )


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return each session's user, time range, seconds played, and event, play, artist and sequence gap counts."""
    events = session_events(events)
    summary = events.groupBy("session_id").agg(
        F.min(parse_user_id()).alias("user_id"),
        utc_time(F.min("ts")).alias("started"),
        utc_time(F.max("ts")).alias("ended"),
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
        count_distinct(when(is_play(), col("artist"))).alias("artists"),
        coalesce(F.sum(when(is_play(), col("length"))), lit(0.0)).alias("seconds"),
    )
    return summary.join(_count_item_gaps(events), "session_id", "left").fillna(
        {"item_gaps": 0}
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions. A null ``to_page`` marks the end of a session."""
    page_views = (
        session_events(events)
        .filter(all_present("page"))
        .select("session_id", "ts", "itemInSession", "page")
    )
    order_by = ["ts", asc_nulls_last("itemInSession"), "page"]
    next_view = col("following")[0]
    transitions = (
        with_lead_values(
            page_views.distinct(),
            ["session_id"],
            order_by,
            floor_to(col("ts"), HOUR),
            ["page", "ts"],
        )
        .groupBy(col("page").alias("from_page"), next_view["page"].alias("to_page"))
        .agg(
            count("*").alias("transitions"),
            (avg(next_view["ts"] - col("ts")) / SECOND).alias("mean_seconds"),
        )
    )
    return with_share(transitions, "transitions", within="from_page").select(
        "from_page", "to_page", "transitions", "share", "mean_seconds"
    )


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute each song's skip rate, counting only plays followed by another play in the same session."""
    plays = session_plays(events, "artist", "song", "length")
    elapsed_ms = col("following")[0]["ts"] - col("ts")
    return (
        with_lead_values(
            plays, ["session_id"], ["ts"], floor_to(col("ts"), HOUR), ["ts"]
        )
        .filter(
            all_present("artist", "song") & (col("length") > 0) & elapsed_ms.isNotNull()
        )
        .groupBy("artist", "song")
        .agg(
            count("*").alias("judged"),
            count_if(elapsed_ms < SKIP_THRESHOLD * SECOND * col("length")).alias(
                "skipped"
            ),
        )
        .withColumn("skip_rate", col("skipped") / col("judged"))
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every logged session."""
    return summarise_sessions(read_table(spark, data_dir, LOG_EVENTS))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page transitions and session exit pages."""
    return count_page_transitions(read_table(spark, data_dir, LOG_EVENTS))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each song is skipped before its halfway point."""
    return skip_rates(read_table(spark, data_dir, LOG_EVENTS))
