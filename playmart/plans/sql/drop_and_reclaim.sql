WITH sizes(table_name, size) AS (
    SELECT 'songplays', count(*) FROM stored_songplays
    UNION ALL SELECT 'time', count(*) FROM stored_time
    UNION ALL SELECT 'users', count(*) FROM stored_users
    UNION ALL SELECT 'songs', count(*) FROM ($dim_songs)
    UNION ALL SELECT 'artists', count(*) FROM ($dim_artists)
)
SELECT phase, table_name,
    NOT (phase = 'dropped' AND table_name IN ('songplays', 'time')) AS table_exists,
    if(table_exists AND phase <> 'reset', size, 0) AS rows_visible,
    rows_visible AS rows_in_storage
FROM sizes, (VALUES ('rebuilt'), ('dropped'), ('reset')) phases(phase)
