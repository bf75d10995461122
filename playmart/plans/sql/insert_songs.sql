SELECT *, 'kept' AS action FROM stored_songs
UNION ALL
SELECT song_id, title, artist_id, year, duration, 'inserted'
FROM ($complete_records) ANTI JOIN stored_songs USING (song_id)
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path) = 1
