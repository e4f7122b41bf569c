WITH {documents},
lexicon AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS feature
    FROM docs JOIN bags USING (id)
    WHERE fold != 'set1'
    GROUP BY term
)
SELECT file_path, label, (SELECT count(*) FROM lexicon) AS size,
       coalesce(list(feature ORDER BY feature) FILTER (feature IS NOT NULL), []) AS features,
       coalesce(list(cnt ORDER BY feature) FILTER (feature IS NOT NULL), []) AS counts
FROM docs JOIN bags USING (id) LEFT JOIN lexicon USING (term)
GROUP BY file_path, label
