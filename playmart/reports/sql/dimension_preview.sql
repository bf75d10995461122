-- row_json is left out, since JSON can be spelt in many ways.
SELECT table_name, place::INT AS position, key_value
FROM (
    SELECT 'users', row_number() OVER (ORDER BY user_id), user_id::VARCHAR FROM stored_users
    UNION ALL SELECT 'songs', row_number() OVER (ORDER BY song_id), song_id FROM stored_songs
    UNION ALL SELECT 'artists', row_number() OVER (ORDER BY artist_id), artist_id FROM stored_artists
    UNION ALL SELECT 'time', row_number() OVER (ORDER BY start_time), strftime(start_time, '%Y-%m-%d %H:%M:%S.%g')
              FROM stored_time
) AS keys(table_name, place, key_value)
WHERE place <= 5
