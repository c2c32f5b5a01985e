SELECT * FROM published_polls
