WITH kept AS (
    SELECT * FROM ($timed_events)
    WHERE page = 'NextSong' AND sessionId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sessionId, ts ORDER BY file_path, line_no) = 1
)
SELECT artist, song, count(*) AS judged, count(*) FILTER (millis < 500 * length) AS skipped,
       skipped / judged AS skip_rate
FROM (SELECT *, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts) - ts AS millis FROM kept)
WHERE artist IS NOT NULL AND song IS NOT NULL AND length > 0 AND millis IS NOT NULL
GROUP BY artist, song
