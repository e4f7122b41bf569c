WITH {documents},
tests AS (SELECT 'set1' AS test_fold),
{width_choice}
SELECT * EXCLUDE (test_fold) FROM chosen
