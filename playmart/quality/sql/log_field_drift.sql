SELECT field,
       field IN ('artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length', 'level',
                 'location', 'method', 'page', 'registration', 'sessionId', 'song', 'status', 'ts',
                 'userAgent', 'userId') AS is_known,
       count(*) AS lines_present, count(*) FILTER (kind = 'NULL') AS lines_null,
       (SELECT count(*) FROM log_lines l
        WHERE ends_with(l.file_path, '.json') AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT') - count(*)
           AS lines_absent,
       count(DISTINCT file_path) AS files, min(file_path) AS first_file, max(file_path) AS last_file
FROM ($json_values)
WHERE source = 'logs'
GROUP BY field
