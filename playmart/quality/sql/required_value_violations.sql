SELECT unnest(['songs', 'songs', 'songs', 'artists']) AS table_name,
       unnest(['title', 'artist_id', 'duration', 'name']) AS column_name, count(*) AS rows_checked,
       count(*) - unnest([count(title), count(artist_id), count(duration), count(artist_name)]) AS violations
FROM song_records
UNION ALL
SELECT unnest(['songplays', 'songplays', 'users', 'users']),
       unnest(['start_time', 'user_id', 'first_name', 'last_name']), count(*),
       count(*) - unnest([count(ts), count(nullif(userId, '')), count(firstName), count(lastName)])
FROM log_events
WHERE page = 'NextSong'
