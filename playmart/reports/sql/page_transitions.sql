WITH steps AS (
    SELECT page AS from_page, lead(page) OVER visit AS to_page, lead(ts) OVER visit - ts AS millis
    FROM (SELECT DISTINCT sessionId, ts, itemInSession, page FROM ($timed_events))
    WHERE sessionId IS NOT NULL AND page IS NOT NULL
    WINDOW visit AS (PARTITION BY sessionId ORDER BY ts, itemInSession NULLS LAST, page)
)
SELECT from_page, to_page, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
       avg(millis) / 1000 AS mean_seconds
FROM steps
GROUP BY from_page, to_page
