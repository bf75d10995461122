WITH latest AS (SELECT user_id, level AS last_level FROM ($dim_users))
SELECT user_id, first_name, last_name, gender, coalesce(last_level, s.level) AS level,
       if(coalesce(last_level, s.level) IS DISTINCT FROM s.level, 'updated', 'kept') AS action
FROM stored_users s LEFT JOIN latest USING (user_id)
UNION ALL
SELECT user_id, first_name, last_name, gender, last_level, 'inserted'
FROM ($user_sightings) JOIN latest USING (user_id) ANTI JOIN stored_users USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_path, line_no) = 1
