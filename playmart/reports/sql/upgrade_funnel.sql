WITH timed AS ($timed_events), starts AS (
    SELECT user_id, min(ts) AS start_ts FROM timed WHERE page = 'NextSong' AND level = 'free' GROUP BY user_id
), views AS (
    SELECT user_id, min(ts) AS view_ts FROM timed JOIN starts USING (user_id)
    WHERE page = 'Upgrade' AND ts >= start_ts GROUP BY user_id
), submits AS (
    SELECT user_id, min(ts) AS submit_ts FROM timed JOIN views USING (user_id)
    WHERE page = 'Submit Upgrade' AND ts >= view_ts GROUP BY user_id
), conversions AS (
    SELECT user_id, min(ts) AS paid_ts FROM timed JOIN submits USING (user_id)
    WHERE page = 'NextSong' AND level = 'paid' AND ts >= submit_ts GROUP BY user_id
)
SELECT date_trunc('week', epoch_ms(start_ts))::DATE AS start_week, count(*) AS started, count(view_ts) AS viewed,
       count(submit_ts) AS submitted, count(paid_ts) AS converted
FROM starts LEFT JOIN views USING (user_id) LEFT JOIN submits USING (user_id) LEFT JOIN conversions USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY start_week
