-- Every top-level value of the raw texts that are one JSON object, and whether it fits its field's type.
WITH texts AS (
    SELECT 'catalog' AS source, file_path, 0 AS line_no, TRY_CAST(content AS JSON) AS doc FROM song_files
    UNION ALL
    SELECT 'logs', file_path, line_no, TRY_CAST(line AS JSON) FROM log_lines
), fields AS (
    SELECT *, unnest(json_keys(doc)) AS field
    FROM texts
    WHERE ends_with(file_path, '.json') AND json_type(doc) = 'OBJECT'
)
SELECT source, file_path, line_no, field, doc ->> field AS value, json_type(doc -> field) AS kind,
       kind = 'NULL' OR CASE data_type
           WHEN 'int' THEN kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value AS INT) IS NOT NULL
           WHEN 'bigint' THEN kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value AS BIGINT) IS NOT NULL
           WHEN 'double' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           ELSE true
       END AS fits
FROM fields
LEFT JOIN ($checked_fields) USING (source, field)
