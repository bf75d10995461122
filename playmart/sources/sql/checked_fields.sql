-- The JSON fields that cannot take just any value.
SELECT *
FROM (VALUES ('catalog', 'num_songs', 'bigint'), ('catalog', 'year', 'int'), ('catalog', 'duration', 'double'),
             ('catalog', 'artist_latitude', 'double'), ('catalog', 'artist_longitude', 'double'),
             ('logs', 'itemInSession', 'bigint'), ('logs', 'sessionId', 'bigint'), ('logs', 'status', 'bigint'),
             ('logs', 'ts', 'bigint'), ('logs', 'length', 'double'), ('logs', 'registration', 'double'),
             ('logs', 'userId', 'string')) AS checked(source, field, data_type)
