-- Each song's last complete record.
SELECT * FROM ($complete_records) QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path DESC) = 1
