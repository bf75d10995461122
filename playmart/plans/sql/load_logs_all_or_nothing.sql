WITH log_events AS ($parsed_log_lines), faults AS ($quarantine_log_lines), facts AS ($fact_songplays)
SELECT file_path,
       if(file_path IN (SELECT file_path FROM faults), 'rolled_back', 'committed') AS status,
       (SELECT count(*) FROM faults x WHERE x.file_path = f.file_path AND reason NOT LIKE 'bad%') AS bad_lines,
       (SELECT count(*) FROM log_events x WHERE x.file_path = f.file_path AND page = 'NextSong') AS plays,
       (SELECT count(*) FROM faults x WHERE x.file_path = f.file_path AND reason LIKE 'bad%') AS bad_plays,
       (SELECT count(*) FROM facts x ANTI JOIN faults USING (file_path) WHERE x.file_path = f.file_path)
           AS facts_stored
FROM (SELECT DISTINCT file_path FROM log_lines WHERE ends_with(file_path, '.json')) f
