-- songplay_id is left out, since the reloaded facts may be numbered in any order.
SELECT * EXCLUDE (songplay_id), 'kept' AS action FROM stored_songplays WHERE start_time::DATE <> '2024-12-30'
UNION ALL
SELECT * EXCLUDE (file_path, line_no), 'reloaded' FROM ($fact_songplays) WHERE start_time::DATE = '2024-12-30'
