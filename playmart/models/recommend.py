"""Recommendations: new artists for a user, similar songs for a song, and users with similar taste."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from playmart.functions.events import is_play
from playmart.functions.nulls import all_present
from playmart.functions.times import HOUR, floor_to
from playmart.models.artists import detect_artist_communities, get_user_artist_pairs
from playmart.operators.joins import skew_join
from playmart.operators.keyed import top_per_key
from playmart.operators.ordered import with_lead_values, with_row_number
from playmart.operators.similarity import find_similar_sets
from playmart.reports.sessions import session_plays
from playmart.schema import LOG_EVENTS, SONGPLAYS
from playmart.scratch import materialize
from playmart.sources.tables import read_table
from playmart.warehouse.exports import open_star

DEFAULT_HISTORY_END = date(2024, 12, 16)

# Smoothing prior: a pseudo-count of average-taste artists per user, which stabilizes short histories.
PRIOR_ARTISTS = 10

# Number of ranking positions per page. Users are joined to rankings by page.
_RANKS_PER_PAGE = 16

# Co-occurrence window: plays up to this many steps apart are related, and closer ones get more weight.
CONTEXT_STEPS = 3

# Added to a song's total weight, so that two rare songs that co-occur once do not get a high similarity.
SHRINKAGE = 5.0


def _page(position: Column) -> Column:
    return floor((position - 1) / _RANKS_PER_PAGE)


def suggest_artists(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each user's ``top_n`` highest-scoring artists that they have not played.

    The model assumes that a user picks a learned community in proportion to their history, or the whole
    catalog with the weight of the prior, and then an artist in that group by popularity. ``score`` is
    proportional to that probability.

    The ranking within a group is the same for all users. A user's best unplayed artists therefore rank no
    lower than ``top_n`` plus the number of artists they have played in that group. Reading each ranking only
    to that depth gives the exact overall top N, at a cost linear in the size of the history.
    """
    played = get_user_artist_pairs(history)
    groups = array(
        struct(
            concat(lit("like "), "community_id").alias("shelf"),
            col("community_share").alias("share"),
        ),
        struct(lit("all").alias("shelf"), lit(1.0).alias("share")),
    )
    artist_groups = materialize(
        detect_artist_communities(played).select(
            "artist_id", "listeners", inline(groups)
        ),
        "shelves",
    )
    ranked = with_row_number(
        artist_groups.drop("share"), ["shelf"], [desc("listeners"), "artist_id"]
    )
    ranked = materialize(ranked.withColumn("page", _page(col("position"))), "rankings")

    played = played.toDF("user_id", "artist_id")
    affinity = when(col("shelf") == "all", 0).otherwise(col("count") / col("share"))
    user_pages = (
        skew_join(played, artist_groups, ["artist_id"])
        .groupBy("user_id", "shelf", "share")
        .count()
        .select(
            "user_id",
            "shelf",
            affinity.alias("affinity"),
            (col("count") + top_n).alias("depth"),
        )
        .withColumn("page", explode(sequence(lit(0), _page(col("depth")))))
    )
    unplayed = (
        skew_join(
            user_pages, ranked, ["shelf", "page"], where=col("position") <= col("depth")
        )
        .groupBy("user_id", "artist_id")
        .agg(F.max(col("listeners") * (col("affinity") + PRIOR_ARTISTS)).alias("score"))
        .join(played, ["user_id", "artist_id"], "left_anti")
    )
    top_artists = top_per_key(
        unplayed, ["user_id"], [desc("score"), "artist_id"], top_n
    )
    return top_artists.select("user_id", "position", "artist_id", "score")


def _song_cooccurrences(events: DataFrame) -> DataFrame:
    """Sum the co-occurrences of each unordered pair of distinct songs, weighted by inverse distance."""
    song = col("song_hash")
    context_song = col("there")
    plays = session_plays(events, "song_hash")
    hour = floor_to(col("ts"), HOUR)
    return (
        with_lead_values(
            plays, ["session_id"], ["ts"], hour, ["song_hash"], CONTEXT_STEPS
        )
        .select(song, posexplode("following.song_hash").alias("between", "there"))
        .filter(song != context_song)
        .groupBy(
            least(song, context_song).alias("this"),
            greatest(song, context_song).alias("other"),
        )
        .agg(F.sum(1 / (col("between") + 1)).alias("weight"))
    )


def find_similar_songs(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most similar songs by co-occurrence for each song, identified by artist and title.

    ``similarity`` is the co-occurrence weight divided by the geometric mean of the two songs' total weights,
    so popular songs do not dominate. Songs that were only ever played alone are omitted. Songs are shuffled
    as hashes, and their names are joined back at the end.
    """
    events = events.filter(is_play() & all_present("artist", "song"))
    events = events.withColumn("song_hash", xxhash64("artist", "song"))
    cooccurrences = materialize(_song_cooccurrences(events), "meetings")
    symmetric = cooccurrences.union(cooccurrences.select("other", "this", "weight"))
    totals = materialize(
        symmetric.groupBy("this").agg((F.sum("weight") + SHRINKAGE).alias("total")),
        "totals",
    )
    names = materialize(
        events.select(col("song_hash").alias("this"), "artist", "song").distinct(),
        "names",
    )

    # A song's own total is the same for all its neighbours, so normalizing by it is deferred until after the top N.
    scaled = skew_join(
        symmetric, totals.withColumnRenamed("this", "other"), ["other"]
    ).select("this", "other", (col("weight") / sqrt("total")).alias("weight"))
    nearest = (
        top_per_key(scaled, ["this"], [desc("weight"), "other"], top_n)
        .join(totals, "this")
        .join(names, "this")
    )
    similar_cols = ("similar_artist", "similar_song")
    return skew_join(
        nearest, names.toDF("other", *similar_cols), ["other"], counted_on=symmetric
    ).select(
        "artist",
        "song",
        "position",
        *similar_cols,
        (col("weight") / sqrt("total")).alias("similarity")
    )


def find_similar_users(
    songplays: DataFrame, threshold: Fraction = Fraction(1, 2), min_artists: int = 5
) -> DataFrame:
    """Find all pairs of users whose sets of played artists have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(get_user_artist_pairs(songplays), threshold, min_artists)
    return pairs.toDF("user_a", "user_b", "shared", "similarity")


def recommend_artists(
    spark: SparkSession, data_dir: str, history_end: date = DEFAULT_HISTORY_END
) -> DataFrame:
    """Recommend ten new artists to each user, training only on songplays before ``history_end``."""
    songplays = open_star(spark, data_dir).read(SONGPLAYS)
    return suggest_artists(
        songplays.filter(col("start_time").cast("date") < history_end)
    )


def learn_similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each song's ten nearest neighbours from play sequences, for autoplay."""
    return find_similar_songs(read_table(spark, data_dir, LOG_EVENTS))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with similar taste in artists. The current implementation has no false negatives."""
    return find_similar_users(open_star(spark, data_dir).read(SONGPLAYS))
