WITH {documents_and_messages}
SELECT term, count(*) AS messages, sum(cnt)::BIGINT AS occurrences, min(day) AS first_day, max(day) AS last_day
FROM messages JOIN bags USING (id)
WHERE term NOT IN (SELECT term FROM docs JOIN bags USING (id))
GROUP BY term
