WITH {documents}
SELECT file_path, fold, label, list(term ORDER BY position) AS terms
FROM files JOIN tokens USING (id)
WHERE token NOT IN (FROM stop_list) AND term NOT IN (FROM stop_list)
GROUP BY ALL
