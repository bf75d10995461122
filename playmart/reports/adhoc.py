"""Ad hoc SQL queries against the star schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.warehouse.exports import open_star
from playmart.warehouse.namespace import register_session_views
from playmart.warehouse.store import Snapshot

Values = Mapping[str, object] | Sequence[object]

LATE_WEEK_LISTENING_BY_RELEASE_YEAR = """
    WITH listening AS (
        SELECT song_id, user_id, artist_id, count(*) AS plays
        FROM songplays JOIN time USING (start_time)
        WHERE level = :level AND weekday >= :first_weekday
        GROUP BY song_id, user_id, artist_id
    )
    SELECT songs.year,
           sum(plays) AS plays,
           count(DISTINCT users.user_id) AS listeners,
           count(DISTINCT artists.artist_id) AS artists,
           sum(plays * songs.duration) AS seconds
    FROM listening
    JOIN songs ON songs.song_id = listening.song_id
    LEFT JOIN users ON users.user_id = listening.user_id
    LEFT JOIN artists ON artists.artist_id = listening.artist_id
    GROUP BY songs.year
"""


def run_sql(star: Snapshot, query: str, params: Values = ()) -> DataFrame:
    """Run a Spark SQL query against songplays, users, songs, artists and time.

    Pass a mapping for named (``:name``) parameters or a sequence for positional (``?``) parameters.
    Values are bound rather than interpolated, so quotes in them cannot cause SQL injection.
    """
    register_session_views(star)
    return star.spark.sql(
        query, args=dict(params) if isinstance(params, Mapping) else list(params)
    )


def sql_over_star(
    spark: SparkSession, data_dir: str, level: str = "paid", first_weekday: int = 5
) -> DataFrame:
    """Report one tier's weekend listening by song release year, using a parameterised query."""
    params = {"level": level, "first_weekday": first_weekday}
    return run_sql(
        open_star(spark, data_dir), LATE_WEEK_LISTENING_BY_RELEASE_YEAR, params
    )
