SELECT gender, count(*) AS users FROM stored_users GROUP BY gender
