WITH marked AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, file_path, line_no) AS opens
    FROM ($valid_plays)
    WHERE level IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts, file_path, line_no)::BIGINT AS period_no
    FROM marked
)
SELECT user_id, period_no, level, min(start_time) AS valid_from,
       lead(min(start_time)) OVER (PARTITION BY user_id ORDER BY period_no) AS valid_to, count(*) AS plays
FROM numbered
GROUP BY user_id, period_no, level
