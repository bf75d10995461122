SELECT file_path, unnest(from_json(TRY_CAST(content AS JSON), '{
    "num_songs": "BIGINT", "artist_id": "VARCHAR", "artist_latitude": "DOUBLE", "artist_longitude": "DOUBLE",
    "artist_location": "VARCHAR", "artist_name": "VARCHAR", "song_id": "VARCHAR", "title": "VARCHAR",
    "duration": "DOUBLE", "year": "INTEGER"}'))
FROM song_files
ANTI JOIN (SELECT * FROM ($json_values) WHERE source = 'catalog' AND NOT fits) USING (file_path)
WHERE ends_with(file_path, '.json') AND json_type(TRY_CAST(content AS JSON)) = 'OBJECT'
