SELECT message_id, CASE prediction WHEN 1 THEN 'spam' WHEN 0 THEN 'ham' ELSE 'unscored' END AS verdict, margin
FROM messages LEFT JOIN predictions USING (id)
