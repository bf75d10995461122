SELECT *, 'kept' AS action FROM stored_artists
UNION ALL
SELECT artist_id, name, location, latitude, longitude, 'inserted'
FROM ($complete_records) ANTI JOIN stored_artists USING (artist_id)
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path) = 1
