SELECT coalesce(l.start_time, s.start_time)::DATE AS day, count(l.start_time) AS logged_plays,
       count(s.start_time) AS stored_plays, count(*) - stored_plays AS not_stored,
       count(*) - logged_plays AS not_logged
FROM (SELECT DISTINCT session_id, start_time FROM ($valid_plays)) l
FULL JOIN (SELECT DISTINCT session_id, start_time FROM stored_songplays) s
    ON s.start_time = l.start_time AND s.session_id IS NOT DISTINCT FROM l.session_id
GROUP BY day
HAVING logged_plays > 0
