WITH {mail_files},
texts AS (FROM files),
{tokens}
SELECT token, term, count(*) AS occurrences FROM tokens GROUP BY ALL
