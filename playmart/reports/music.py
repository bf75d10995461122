"""Music reports: weekly charts, artist listening time and song co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    date_add,
    desc,
    lit,
    struct,
    trunc,
)

from playmart.functions.nulls import all_present
from playmart.functions.times import week_start
from playmart.operators.baskets import frequent_pairs
from playmart.operators.joins import skew_join
from playmart.operators.ordered import with_row_number
from playmart.schema import ARTISTS, SONGPLAYS, SONGS
from playmart.scratch import materialize
from playmart.warehouse.exports import open_star


def weekly_chart(
    songplays: DataFrame, songs: DataFrame, artists: DataFrame, top_n: int = 10
) -> DataFrame:
    """List each week's most played catalog songs with their previous week's rank, even if outside ``top_n``."""
    weekly_counts = (
        songplays.filter(all_present("song_id"))
        .groupBy(week_start(col("start_time")).alias("week_start"), "song_id")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
        .join(songs.select("song_id", "title", "artist_id"), "song_id")
    )
    ranked = with_row_number(weekly_counts, ["week_start"], [desc("plays"), "song_id"])
    position = col("position").cast("int")
    previous_week = ranked.select(
        date_add("week_start", 7).alias("week_start"),
        "song_id",
        position.alias("previous_position"),
    )
    return (
        ranked.filter(position <= top_n)
        .join(previous_week, ["week_start", "song_id"], "left")
        .join(
            artists.select("artist_id", col("name").alias("artist_name")),
            "artist_id",
            "left",
        )
        .select(
            "week_start",
            position,
            "song_id",
            "title",
            "artist_name",
            "plays",
            "listeners",
            "previous_position",
        )
    )


def monthly_artist_credit(
    songplays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Attribute plays to artists by month, splitting each play equally across its matched songs."""
    # Use a struct as the join key so that null session ids compare as equal.
    play_key = struct("user_id", "session_id", "start_time").alias("play")
    matched = songplays.filter(all_present("song_id"))
    candidates = skew_join(
        matched.select(play_key, "song_id").distinct(),
        songs.select("song_id", "artist_id", "duration"),
        SONGS.key,
        counted_on=matched,
    )
    candidates = materialize(candidates, "credits")
    ambiguous_plays = candidates.groupBy("play").count().filter(col("count") > 1)
    weight = 1 / coalesce("count", lit(1))
    return (
        skew_join(candidates, ambiguous_plays, ["play"], "left")
        .groupBy(
            trunc(col("play.start_time").cast("date"), "month").alias("month"),
            "artist_id",
        )
        .agg(
            F.sum(weight).alias("plays"),
            F.sum(weight * col("duration")).alias("seconds"),
            count_distinct("play.user_id").alias("listeners"),
            count_distinct("song_id").alias("songs"),
        )
        .join(artists.select("artist_id", "name"), "artist_id", "left")
        .select("month", "artist_id", "name", "plays", "seconds", "listeners", "songs")
    )


def song_pairs(songplays: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Find song pairs that co-occur in at least ``min_sessions`` sessions. ``lift`` is observed / expected count."""
    basket_items = songplays.filter(all_present("session_id", "song_id")).select(
        concat_ws(" ", "user_id", "session_id").alias("basket"),
        col("song_id").alias("item"),
    )
    return frequent_pairs(basket_items, min_sessions).toDF(
        "song_a", "song_b", "together", "sessions_a", "sessions_b", "lift"
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's ten most played songs."""
    star = open_star(spark, data_dir)
    return weekly_chart(star.read(SONGPLAYS), star.read(SONGS), star.read(ARTISTS))


def artist_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each artist's monthly plays, listeners and listening time, without double-counting plays."""
    star = open_star(spark, data_dir)
    return monthly_artist_credit(
        star.read(SONGPLAYS), star.read(SONGS), star.read(ARTISTS)
    )


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report song pairs that co-occur in at least three sessions."""
    return song_pairs(open_star(spark, data_dir).read(SONGPLAYS))
