WITH RECURSIVE names AS (
    SELECT artist_id, artist_name AS name FROM song_records WHERE artist_id IS NOT NULL
    UNION
    SELECT artist_id, name FROM stored_artists
), links AS (
    SELECT DISTINCT a.artist_id AS near, b.artist_id AS far FROM names a JOIN names b USING (name) WHERE name <> ''
), reachable(artist_id, reached) AS (
    SELECT DISTINCT artist_id, artist_id FROM names
    UNION
    SELECT artist_id, far FROM reachable JOIN links ON near = reached
)
SELECT artist_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY artist_id
