-- Each topic name of an enabled logger once, with the target that applies.
SELECT l.*, r.topic AS topic_name, arg_max(r.target_topic, r.rule_id) FILTER (r.target_topic IS NOT NULL) AS target
FROM live_loggers l JOIN logging_rules r USING (logger_id)
WHERE r.topic IS NOT NULL GROUP BY ALL
