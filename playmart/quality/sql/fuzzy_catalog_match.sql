-- DuckDB counts edits in bytes, so the letters of each two titles are first mapped to single bytes.
WITH unknown AS (
    SELECT artist, song, count(*) AS plays
    FROM log_events ANTI JOIN ($song_catalog) ON title = song AND artist_name = artist
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY artist, song
), compared AS (
    SELECT *, regexp_extract_all(lower(trim(song, ' ')), '(?s).') AS asked,
           regexp_extract_all(lower(trim(title, ' ')), '(?s).') AS known, list_distinct(asked || known) AS letters
    FROM unknown JOIN ($song_catalog) ON lower(trim(artist_name, ' ')) = lower(trim(artist, ' '))
), measured AS (
    SELECT *, levenshtein(coalesce(array_to_string([chr(list_position(letters, x)) FOR x IN asked], ''), ''),
                          coalesce(array_to_string([chr(list_position(letters, x)) FOR x IN known], ''), '')) AS edits
    FROM compared
)
SELECT artist, song, song_id, artist_id, title, edits::INT AS distance, plays
FROM measured
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY edits, song_id) = 1
