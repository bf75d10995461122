SELECT l.file_path, l.line_no,
       CASE WHEN json_type(TRY_CAST(line AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN e.line_no IS NULL THEN 'wrong_type'
            WHEN page = 'NextSong' AND (ts BETWEEN 0 AND 4102444799999) IS NOT TRUE THEN 'bad_time'
            WHEN page = 'NextSong' AND regexp_full_match(userId, '[0-9]{1,18}') IS NOT TRUE THEN 'bad_user'
       END AS reason,
       line
FROM log_lines l
LEFT JOIN ($parsed_log_lines) e ON e.file_path = l.file_path AND e.line_no = l.line_no
WHERE ends_with(l.file_path, '.json') AND NOT regexp_full_match(line, '[ \t\r\n]*') AND reason IS NOT NULL
