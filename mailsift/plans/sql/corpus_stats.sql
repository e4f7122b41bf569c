WITH {documents}
SELECT 'fold' AS scope, fold, {set_sizes} FROM docs JOIN bags USING (id) GROUP BY fold
UNION ALL
SELECT 'corpus', 'all', {set_sizes} FROM docs JOIN bags USING (id)
