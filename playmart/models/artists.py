"""Artist graph models: PageRank over listener transitions and community detection over shared listeners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct

from playmart.functions.nulls import all_present
from playmart.functions.times import HOUR, epoch_millis, floor_to
from playmart.operators.communities import bipartite_communities
from playmart.operators.graph import page_rank
from playmart.operators.joins import skew_join
from playmart.operators.keyed import union_all
from playmart.operators.ordered import with_lead_values
from playmart.schema import SONGPLAYS
from playmart.scratch import materialize
from playmart.warehouse.exports import open_star


def count_artist_transitions(songplays: DataFrame) -> DataFrame:
    """Count within-session transitions (``moves``) from a ``source`` artist to a different ``target`` artist.

    Plays with the same timestamp form a group with no internal transitions. The play with the lowest ID is the
    target of the group's incoming transition, and the play with the highest ID is the source of the outgoing one.
    """
    session_keys = ["user_id", "session_id"]
    timestamp_groups = songplays.groupBy(*session_keys, "start_time").agg(
        min_by("artist_id", "songplay_id").alias("entered_by"),
        max_by("artist_id", "songplay_id").alias("source"),
    )
    hour_bucket = floor_to(epoch_millis(col("start_time")), HOUR)
    return (
        with_lead_values(
            timestamp_groups, session_keys, ["start_time"], hour_bucket, ["entered_by"]
        )
        .withColumn("target", col("following")[0]["entered_by"])
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("moves"))
    )


def rank_artists(songplays: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score artists by PageRank on the transition graph and count their incoming and outgoing transitions."""
    plays = songplays.filter(all_present("session_id", "artist_id"))
    transitions = materialize(count_artist_transitions(plays), "moves")
    endpoints = union_all(
        [
            plays.select(
                col("artist_id").alias("node"),
                lit(0).alias("moves_in"),
                lit(0).alias("moves_out"),
            ),
            transitions.select(
                col("target").alias("node"), col("moves").alias("moves_in")
            ),
            transitions.select(
                col("source").alias("node"), col("moves").alias("moves_out")
            ),
        ]
    )
    totals = endpoints.groupBy("node").agg(
        F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out")
    )
    artists = materialize(totals, "artists")
    edges = skew_join(
        transitions,
        artists.select(col("node").alias("source"), "moves_out"),
        ["source"],
    ).select("source", "target", (col("moves") / col("moves_out")).alias("share"))
    return (
        page_rank(artists, edges, damping)
        .join(artists, "node")
        .withColumnRenamed("node", "artist_id")
    )


def get_user_artist_pairs(songplays: DataFrame) -> DataFrame:
    """Return the distinct pairs of user (``owner``) and played artist (``item``)."""
    pairs = songplays.select(
        col("user_id").alias("owner"), col("artist_id").alias("item")
    )
    return materialize(pairs.filter(all_present("item")).distinct(), "heard")


def detect_artist_communities(user_artist_pairs: DataFrame) -> DataFrame:
    """Assign each artist to one community of artists that share listeners.

    A community is identified by its artist with the most listeners. ``community_share`` is the community's
    fraction of all user-artist pairs.
    """
    members = bipartite_communities(user_artist_pairs)
    communities = members.groupBy("community").agg(
        min_by("item", struct(-col("degree"), "item")).alias("community_id"),
        count("*").alias("community_size"),
        F.sum("degree").alias("volume"),
    )
    return skew_join(members, communities, ["community"]).select(
        col("item").alias("artist_id"),
        "community_id",
        "community_size",
        (col("volume") / members.agg(F.sum("degree")).scalar()).alias(
            "community_share"
        ),
        col("degree").alias("listeners"),
    )


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over listeners' artist-to-artist transitions."""
    return rank_artists(open_star(spark, data_dir).read(SONGPLAYS))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists that share listeners, as a proxy for genre, which the catalog lacks."""
    return detect_artist_communities(
        get_user_artist_pairs(open_star(spark, data_dir).read(SONGPLAYS))
    )
