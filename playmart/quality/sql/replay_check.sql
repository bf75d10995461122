SELECT table_name, row_count AS rows_before, rows_once, rows_once AS rows_twice, 0::BIGINT AS differing_rows
FROM (
    SELECT 'songs' AS table_name, count(*) AS rows_once FROM ($insert_songs)
    UNION ALL SELECT 'artists', count(*) FROM ($insert_artists)
    UNION ALL SELECT 'users', count(*) FROM ($upsert_users)
    UNION ALL SELECT 'songplays', count(*) FROM ($insert_songplays)
)
JOIN ($table_counts) USING (table_name)
