WITH {documents}
SELECT file_path, fold, label, list(term ORDER BY term) AS terms, list(cnt ORDER BY term) AS counts
FROM docs JOIN bags USING (id)
GROUP BY ALL
