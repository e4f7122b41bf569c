WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
{scored_messages}
SELECT mailbox_id, sent_at::DATE AS day, count(*) AS messages, count(*) FILTER (prediction = 1) AS spam,
       count(*) FILTER (received_at > sent_at + INTERVAL 24 HOUR) AS late, spam / count(*) AS spam_rate
FROM messages LEFT JOIN predictions USING (id)
WHERE mailbox_id IS NOT NULL AND sent_at IS NOT NULL
GROUP BY 1, 2
