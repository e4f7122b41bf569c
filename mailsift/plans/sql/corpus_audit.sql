WITH {documents}
SELECT file_path,
       CASE WHEN file_path NOT IN (SELECT id FROM files) THEN 'misplaced'
            WHEN coalesce(contents, '') = '' THEN 'no_text'
            WHEN file_path NOT IN (SELECT id FROM tokens) THEN 'no_token'
            ELSE 'only_stop_words'
       END AS reason
FROM mail_files ANTI JOIN docs USING (file_path)
