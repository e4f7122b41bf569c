WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
{scored_messages},
truths AS (
    SELECT day, is_spam::INT AS label, prediction
    FROM messages JOIN predictions USING (id) JOIN user_reports USING (message_id)
    WHERE is_spam IS NOT NULL AND reported_at BETWEEN received_at AND received_at + INTERVAL 168 HOUR
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT day, {cells} FROM truths GROUP BY day
