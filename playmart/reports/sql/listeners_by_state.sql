WITH placed AS (
    SELECT user_id,
           list_distinct([x FOR x IN string_split(regexp_extract(location, '(?s).*, (.*)', 1), '-') IF x <> ''])
               AS states
    FROM stored_songplays
), per_user AS (
    SELECT state, user_id, count(*) AS n
    FROM (SELECT user_id, unnest(if(len(states) > 0, states, [NULL])) AS state FROM placed)
    GROUP BY state, user_id
)
SELECT state, sum(n)::BIGINT AS plays, count(*) AS listeners, first(user_id ORDER BY n DESC, user_id) AS top_user_id,
       max(n) AS top_user_plays
FROM per_user
GROUP BY state
