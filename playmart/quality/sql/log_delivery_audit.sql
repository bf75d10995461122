WITH marked AS (
    SELECT file_path, if(ts BETWEEN 0 AND 4102444799999, ts, NULL) AS timed,
           max(timed) OVER (ORDER BY file_path, line_no) AS newest,
           row_number() OVER (
               PARTITION BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
                            method, page, registration, sessionId, song, status, ts, userAgent, userId
               ORDER BY file_path, line_no) AS copy_no
    FROM log_events
)
SELECT file_path, count(*) AS events, count(*) FILTER (copy_no > 1) AS repeats, count(*) - count(timed) AS untimed,
       count(*) FILTER (timed < newest - 86400000) AS late
FROM marked
GROUP BY file_path
