WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
{cross_validation}
SELECT mailbox_id, {cells} FROM predictions JOIN docs USING (id, label) WHERE mailbox_id IS NOT NULL GROUP BY ALL
