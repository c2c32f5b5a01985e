-- The Json-format topic names of enabled loggers, taken apart.
SELECT * FROM logger_topics JOIN parsed_names USING (topic_name) WHERE data_format = 'Json'
