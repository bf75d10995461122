SELECT count(*) AS records, count(DISTINCT song_id) AS song_ids, count(DISTINCT title) AS titles,
       count(DISTINCT artist_id) AS artist_ids, count(DISTINCT artist_name) AS artist_names,
       count(*) FILTER (year IS NULL OR year = 0) AS without_year,
       count(*) FILTER (artist_location IS NULL OR artist_location = '') AS without_location,
       count(*) FILTER (artist_latitude IS NULL OR artist_longitude IS NULL) AS without_coordinates
FROM song_records
