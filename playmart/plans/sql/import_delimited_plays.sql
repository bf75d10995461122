WITH cut AS (
    SELECT *, regexp_extract_all(line || '|', '(''(?:[^'']|'''')*''|[^''|][^|]*|)\|', 1) AS raw FROM transfer_lines
), fields AS (
    SELECT file_path, line_no,
           [nullif(if(x LIKE '''%', replace(x[2:-2], repeat('''', 2), ''''), x), 'NaN') FOR x IN raw] AS f
    FROM cut
    WHERE len(raw) = 9 AND array_to_string(raw, '|') = line
)
SELECT file_path, line_no, TRY_CAST(f[1] AS TIMESTAMP) AS start_time, TRY_CAST(f[2] AS BIGINT) AS user_id,
       f[3] AS level, f[4] AS song, f[5] AS artist, f[6] AS session_id, f[7] AS location, f[8] AS user_agent,
       TRY_CAST(f[9] AS DOUBLE) AS length
FROM fields
WHERE strftime(start_time, '%Y-%m-%d %H:%M:%S.%g') = f[1] AND year(start_time) BETWEEN 1 AND 9999
  AND regexp_full_match(f[2], '[0-9]{1,18}')
  AND (f[9] IS NULL OR regexp_full_match(f[9], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(length))
