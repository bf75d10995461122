-- The catalog records that can fill both a song and an artist.
SELECT file_path, song_id, title, artist_id, year, duration, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
  AND artist_id IS NOT NULL AND artist_name IS NOT NULL
