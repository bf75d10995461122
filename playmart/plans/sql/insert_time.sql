SELECT *, 'kept' AS action FROM stored_time
UNION ALL
SELECT *, 'inserted' FROM ($dim_time) ANTI JOIN stored_time USING (start_time)
