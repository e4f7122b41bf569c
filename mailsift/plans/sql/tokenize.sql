WITH {mail_files},
texts AS (FROM files),
{tokens}
SELECT id AS file_path, position, token, term FROM tokens
