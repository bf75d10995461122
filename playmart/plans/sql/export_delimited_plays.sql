SELECT start_time, user_id, nullif(level, 'NaN') AS level, nullif(song, 'NaN') AS song,
       nullif(artist, 'NaN') AS artist, session_id, nullif(location, 'NaN') AS location,
       nullif(user_agent, 'NaN') AS user_agent, if(isnan(length), NULL, length) AS length
FROM ($valid_plays)
