WITH tastes AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS artists
    FROM (SELECT DISTINCT user_id, artist_id FROM stored_songplays WHERE artist_id IS NOT NULL)
    QUALIFY artists >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared,
       count(*) / (a.artists + b.artists - count(*)) AS similarity
FROM tastes a JOIN tastes b ON a.artist_id = b.artist_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.artists, b.artists
HAVING similarity >= 0.5
