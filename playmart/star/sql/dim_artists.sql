SELECT artist_id, name, location, latitude, longitude
FROM ($current_records)
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path DESC) = 1
