SELECT * RENAME (firstName AS first_name, itemInSession AS item_in_session, lastName AS last_name,
                 sessionId AS session_id, userAgent AS user_agent, userId AS user_id)
FROM ($parsed_log_lines)
