-- Each point for every enabled logger that subscribes to it.
SELECT * FROM bus_points JOIN logger_topics USING (topic_name) WHERE data_format = 'Json'
