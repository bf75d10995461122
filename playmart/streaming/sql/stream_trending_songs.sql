SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, artist, song)::INT AS position,
       artist, song, count(*) AS plays
FROM (SELECT artist, song, epoch_ms((ts // 21600000 - unnest([0, 1, 2, 3])) * 21600000) AS period_start
      FROM ($timed_events)
      WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL)
GROUP BY period_start, artist, song
QUALIFY position <= 5
