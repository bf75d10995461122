SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, level, count(*) AS plays, coalesce(sum(length), 0) AS seconds
FROM ($timed_events)
WHERE page = 'NextSong'
GROUP BY hour_start, level
