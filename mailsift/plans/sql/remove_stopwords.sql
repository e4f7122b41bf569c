WITH {mail_files},
{stop_words},
stop_list AS (SELECT word FROM stop_words WHERE stop_file = 'wide'),
texts AS (FROM files),
{tokens},
marked AS (SELECT *, token IN (FROM stop_list) AS as_written, term IN (FROM stop_list) AS normalised FROM tokens)
SELECT file_path, count(*) FILTER (as_written) AS dropped_tokens,
       count(*) FILTER (normalised AND NOT as_written) AS dropped_terms,
       coalesce(list(term ORDER BY position) FILTER (NOT as_written AND NOT normalised), []) AS terms
FROM files LEFT JOIN marked USING (id)
GROUP BY file_path
