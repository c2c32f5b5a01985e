SELECT *, count(*) OVER (PARTITION BY topic_name) AS client_count FROM held_names WHERE topic_name NOT ILIKE '$sys/%'
