WITH stored_songs AS ($dim_songs), stored_artists AS ($dim_artists), loaded AS (
    SELECT 'songs' AS table_name, count(*) AS row_count FROM stored_songs
    UNION ALL SELECT 'artists', count(*) FROM stored_artists
    UNION ALL SELECT 'time', count(*) FROM ($dim_time)
    UNION ALL SELECT 'users', count(*) FROM ($dim_users)
    UNION ALL SELECT 'songplays', count(*) FROM ($fact_songplays)
)
SELECT 'resumed' AS phase, * FROM loaded
UNION ALL
SELECT 'stopped', table_name, if(table_name IN ('songs', 'artists'), row_count, 0) FROM loaded
