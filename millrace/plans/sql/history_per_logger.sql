SELECT * FROM logger_histories
