SELECT m.* FROM monitored_nodes m JOIN parsed_names USING (topic_name)
WHERE topic_type = 'Path' AND topic_name IN (SELECT topic FROM logging_rules)
