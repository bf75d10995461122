SELECT user_id, first_name, last_name, gender, level
FROM ($user_sightings)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_path DESC, line_no DESC) = 1
