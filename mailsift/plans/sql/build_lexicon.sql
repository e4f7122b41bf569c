WITH {documents}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS feature, sum(cnt)::BIGINT AS occurrences, count(*) AS n_docs
FROM docs JOIN bags USING (id)
WHERE fold != 'set1'
GROUP BY term
