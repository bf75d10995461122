SELECT source, field, count(value) AS values_checked,
       count(value) FILTER (NOT if(field = 'userId', regexp_full_match(value, '[0-9]{0,18}'), fits)) AS violations
FROM ($checked_fields) LEFT JOIN ($json_values) USING (source, field)
GROUP BY source, field
