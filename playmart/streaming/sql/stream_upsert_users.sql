SELECT * EXCLUDE (action) FROM ($upsert_users)
