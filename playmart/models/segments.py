"""Listener segmentation by time of day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit

from playmart.schema import SONGPLAYS
from playmart.scratch import materialize
from playmart.warehouse.exports import open_star

# The first and last UTC hour of each part of the day.
DAY_PARTS = {
    "night": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 17),
    "evening": (18, 23),
}

MAX_ITERATIONS = 1000


def segment_listeners(
    songplays: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Compute each user's share of plays per part of the day, and assign a k-means ``segment`` from those shares.

    All users are weighted equally, regardless of play count.
    """
    hour = F.hour("start_time")
    shares = (
        avg(hour.between(*hours).cast("int")).alias(name)
        for name, hours in DAY_PARTS.items()
    )
    users = materialize(songplays.groupBy("user_id").agg(*shares), "shares")
    if users.select(*DAY_PARTS).distinct().limit(2).count() < 2:
        return users.withColumn("segment", lit(0))
    features = users.withColumn("features", array_to_vector(array(*DAY_PARTS)))
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
        predictionCol="segment",
    ).fit(features)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The segments have not settled after {MAX_ITERATIONS} iterations."
        )
    return model.transform(features).drop("features")


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day at which they listen."""
    return segment_listeners(open_star(spark, data_dir).read(SONGPLAYS))
