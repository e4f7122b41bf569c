WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
{documents_and_messages},
{vectors},
first_reports AS (
    SELECT message_id, reported_at, is_spam::INT AS label
    FROM user_reports
    WHERE is_spam IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY reported_at, report_id) = 1
),
usable AS (FROM messages SEMI JOIN bags USING (id)),
days AS (SELECT DISTINCT config, day AS model FROM usable, configs),
training AS (
    SELECT config, model, id, label FROM docs, days
    UNION ALL
    SELECT config, model, id, label
    FROM usable JOIN first_reports USING (message_id), days
    WHERE received_at < model AND reported_at < model
),
scoring AS (SELECT config, day AS model, id, NULL AS label FROM usable, configs),
{naive_bayes}
SELECT message_id, day, margin, prediction FROM usable JOIN predictions USING (id)
