WITH {stop_words}
SELECT stop_file, word, count(*) AS mentions FROM stop_words GROUP BY ALL
