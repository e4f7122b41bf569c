WITH {documents},
test AS (SELECT 'set1' AS test_fold, 'unsigned' AS mode),
{experiment}
FROM results
