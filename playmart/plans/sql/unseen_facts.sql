-- The facts, without ids, of the surrounding statement's "delivered" plays that are not stored yet.
WITH plays AS (
    SELECT p.*
    FROM delivered p
    ANTI JOIN stored_songplays f ON f.start_time = p.start_time AND f.session_id IS NOT DISTINCT FROM p.session_id
    QUALIFY row_number() OVER (PARTITION BY p.session_id, p.start_time ORDER BY file_path, line_no) = 1
)
SELECT * EXCLUDE (file_path, line_no) FROM ($loose_facts)
