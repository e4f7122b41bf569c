{stop_words},
stop_list AS (SELECT word FROM stop_words WHERE stop_file = 'basic')
