WITH {documents},
test AS (SELECT 'set1' AS test_fold, 'signed' AS mode),
{experiment}
SELECT *, {rates} FROM results
