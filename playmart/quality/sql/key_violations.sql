WITH plays AS (SELECT * FROM log_events WHERE page = 'NextSong'), offered(table_name, value) AS (
    SELECT 'songs', song_id FROM song_records
    UNION ALL SELECT 'artists', artist_id FROM song_records
    UNION ALL SELECT 'songplays', songplay_id::VARCHAR FROM songplay_batches
    UNION ALL SELECT 'users', if(regexp_full_match(userId, '[0-9]{1,18}'), userId::BIGINT, NULL)::VARCHAR FROM plays
    UNION ALL SELECT 'time', if(ts BETWEEN 0 AND 4102444799999, epoch_ms(ts), NULL)::VARCHAR FROM plays
)
SELECT t.table_name, count(o.table_name) AS rows_checked, count(o.table_name) - count(o.value) AS null_keys,
       count(DISTINCT o.value) AS distinct_keys, count(o.value) - count(DISTINCT o.value) AS repeated_keys,
       count(DISTINCT k.value) AS stored_keys
FROM ($table_counts) t
LEFT JOIN offered o ON o.table_name = t.table_name
LEFT JOIN ($stored_keys) k ON k.table_name = o.table_name AND k.value = o.value
GROUP BY t.table_name
