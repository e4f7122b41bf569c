{mail_files},
{basic_stop_list},
messages AS (SELECT DISTINCT *, message_id::VARCHAR AS id, received_at::DATE AS day FROM inbox_mail),
texts AS (SELECT id, contents FROM files UNION ALL SELECT id, contents FROM messages),
{bags},
docs AS (FROM files SEMI JOIN bags USING (id))
