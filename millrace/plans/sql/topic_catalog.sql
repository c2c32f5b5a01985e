SELECT n.*,
    CASE WHEN topic_path = '' THEN []
        ELSE [replace(level, chr(1), '/') FOR level IN string_split(replace(topic_path, '\/', chr(1)), '/')] END
            AS levels,
    (SELECT count(*) FROM logging_rules WHERE topic = n.topic_name)
        + (SELECT count(*) FROM subscription_events e WHERE e.topic_name = n.topic_name) AS uses
FROM parsed_names n
