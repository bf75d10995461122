WITH counted AS (
    SELECT batch_id, count(*) AS rows_offered,
           count(*) FILTER (songplay_id IS NULL OR start_time IS NULL OR user_id IS NULL) AS incomplete_rows,
           count(*) FILTER (songplay_id IN (SELECT songplay_id FROM stored_songplays)) AS stored_key_rows,
           count(*) FILTER (uses > 1) AS repeated_key_rows
    FROM (SELECT *, count(songplay_id) OVER (PARTITION BY songplay_id) AS uses FROM songplay_batches)
    GROUP BY batch_id
)
SELECT batch_id, if(incomplete_rows + stored_key_rows + repeated_key_rows = 0, 'appended', 'refused') AS status,
       * EXCLUDE (batch_id), if(status = 'appended', rows_offered, 0) AS rows_appended
FROM counted
