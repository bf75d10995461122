-- The events that have a valid time, with their user's number if they have one.
SELECT *, if(regexp_full_match(userId, '[0-9]{1,18}'), TRY_CAST(userId AS BIGINT), NULL) AS user_id
FROM log_events
WHERE ts BETWEEN 0 AND 4102444799999
