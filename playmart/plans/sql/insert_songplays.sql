SELECT *, 'kept' AS action FROM stored_songplays
UNION ALL
SELECT * EXCLUDE (entry_no, batch_id), 'inserted'
FROM songplay_batches ANTI JOIN stored_songplays USING (songplay_id)
WHERE songplay_id IS NOT NULL AND start_time IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY songplay_id ORDER BY entry_no) = 1
