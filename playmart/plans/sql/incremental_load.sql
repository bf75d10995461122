WITH songs_after AS ($insert_songs), artists_after AS ($insert_artists), new_facts AS (
    WITH stored_songs AS (FROM songs_after), stored_artists AS (FROM artists_after) FROM ($append_new_plays)
), actions AS (
    SELECT unnest(['songplays', 'users', 'songs', 'artists', 'time']) AS table_name, NULL AS action
    UNION ALL SELECT 'songs', action FROM songs_after
    UNION ALL SELECT 'artists', action FROM artists_after
    UNION ALL SELECT 'users', action FROM ($upsert_users)
    UNION ALL SELECT 'time', action FROM ($insert_time)
    UNION ALL SELECT 'songplays', 'kept' FROM stored_songplays
    UNION ALL SELECT 'songplays', 'inserted' FROM new_facts
)
SELECT table_name, count(*) FILTER (action <> 'inserted') AS rows_before,
       count(*) FILTER (action = 'inserted') AS inserted, count(*) FILTER (action = 'updated') AS updated,
       count(action) AS rows_after
FROM actions
GROUP BY table_name
