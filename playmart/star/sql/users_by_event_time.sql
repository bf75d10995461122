SELECT t.user_id, t.first_name, t.last_name, t.gender, t.level, t.start_time AS last_play,
       a.level AS arrival_level, t.level <> a.level AS differs
FROM ($user_sightings) t
JOIN ($dim_users) a ON a.user_id = t.user_id
QUALIFY row_number() OVER (PARTITION BY t.user_id ORDER BY ts DESC, file_path DESC, line_no DESC) = 1
