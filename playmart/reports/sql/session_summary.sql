WITH timed AS (SELECT *, page = 'NextSong' AS is_play FROM ($timed_events) WHERE sessionId IS NOT NULL),
items AS (SELECT DISTINCT sessionId AS item_session, itemInSession AS item FROM timed)
SELECT sessionId AS session_id, min(user_id) AS user_id, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended,
       count(*) AS events, count(*) FILTER (is_play) AS plays, count(DISTINCT artist) FILTER (is_play) AS artists,
       coalesce(sum(length) FILTER (is_play), 0) AS seconds,
       count(DISTINCT itemInSession) FILTER (itemInSession > 0 AND item IS NULL) AS item_gaps
FROM timed LEFT JOIN items ON item_session = sessionId AND item = itemInSession::HUGEINT - 1
GROUP BY sessionId
