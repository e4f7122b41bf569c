WITH {documents},
tests AS (SELECT DISTINCT fold AS test_fold FROM docs),
{width_choice}
FROM chosen
