WITH {documents}
SELECT id AS file_path, min(entry_no) AS feature, cnt AS value
FROM bags JOIN word_list ON word = term
GROUP BY id, term, cnt
