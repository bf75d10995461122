WITH per_file AS (
    SELECT source, file_path, ends_with(file_path, '.json') AS is_json,
           count(*) FILTER (ends_with(file_path, '.json') AND NOT regexp_full_match(text, '[ \t\r\n]*')) AS filled
    FROM (SELECT 'catalog' AS source, file_path, content AS text FROM song_files
          UNION ALL SELECT 'logs', file_path, line FROM log_lines)
    GROUP BY source, file_path
)
SELECT source, regexp_replace(file_path, '/?[^/]*\z', '') AS folder, count(*) FILTER (is_json) AS files,
       count(*) FILTER (is_json AND filled = 0) AS empty_files, count(*) FILTER (NOT is_json) AS ignored_files,
       sum(filled)::BIGINT AS records
FROM per_file
GROUP BY source, folder
