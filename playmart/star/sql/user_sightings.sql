-- The valid plays that describe their user fully.
SELECT *
FROM ($valid_plays)
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND gender IS NOT NULL AND level IS NOT NULL
