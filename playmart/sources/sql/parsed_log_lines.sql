-- The sound lines of the raw log, in the layout of log_events.
SELECT file_path, line_no, unnest(from_json(TRY_CAST(line AS JSON), '{
    "artist": "VARCHAR", "auth": "VARCHAR", "firstName": "VARCHAR", "gender": "VARCHAR",
    "itemInSession": "BIGINT", "lastName": "VARCHAR", "length": "DOUBLE", "level": "VARCHAR",
    "location": "VARCHAR", "method": "VARCHAR", "page": "VARCHAR", "registration": "DOUBLE",
    "sessionId": "BIGINT", "song": "VARCHAR", "status": "BIGINT", "ts": "BIGINT",
    "userAgent": "VARCHAR", "userId": "VARCHAR"}'))
FROM log_lines
ANTI JOIN (SELECT * FROM ($json_values) WHERE source = 'logs' AND NOT fits) USING (file_path, line_no)
WHERE ends_with(file_path, '.json') AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
