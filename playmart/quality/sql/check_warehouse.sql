WITH checks AS (
    SELECT 'songplays' AS table_name, count(*) AS n, MAP {
        'key songplay_id': n - count(DISTINCT songplay_id),
        'required start_time': n - count(start_time),
        'required user_id': n - count(user_id),
        'type start_time': (typeof(min(start_time)) NOT LIKE 'TIMESTAMP%')::BIGINT,
        'type user_id': (typeof(min(user_id)) NOT IN ('INTEGER', 'BIGINT'))::BIGINT} AS found
    FROM stored_songplays
    UNION ALL
    SELECT 'users', count(*) AS n, MAP {
        'key user_id': n - count(DISTINCT user_id),
        'required first_name': n - count(first_name),
        'required last_name': n - count(last_name),
        'type user_id': (typeof(min(user_id)) NOT IN ('INTEGER', 'BIGINT'))::BIGINT}
    FROM stored_users
    UNION ALL
    SELECT 'songs', count(*) AS n, MAP {
        'key song_id': n - count(DISTINCT song_id),
        'required title': n - count(title),
        'required artist_id': n - count(artist_id),
        'required duration': n - count(duration),
        'type year': (typeof(min(year)) <> 'INTEGER')::BIGINT}
    FROM stored_songs
    UNION ALL
    SELECT 'artists', count(*) AS n, MAP {
        'key artist_id': n - count(DISTINCT artist_id),
        'required name': n - count(name),
        'type latitude': (typeof(min(latitude)) <> 'DOUBLE')::BIGINT,
        'type longitude': (typeof(min(longitude)) <> 'DOUBLE')::BIGINT}
    FROM stored_artists
    UNION ALL
    SELECT 'time', count(*) AS n, MAP {'key start_time': n - count(DISTINCT start_time)} FROM stored_time
)
SELECT table_name, split_part(name, ' ', 1) AS check_name, split_part(name, ' ', 2) AS column_name,
       n AS row_count, found[name] AS violations
FROM (SELECT *, unnest(map_keys(found)) AS name FROM checks)
