WITH wanted AS (FROM (VALUES ('lexicon', NULL), ('signed', 1000), ('unsigned', 1000)) AS w(mode, width)),
{documents_and_messages},
{vectors},
truths AS (
    SELECT message_id::VARCHAR AS id, is_spam::INT AS label FROM user_reports WHERE is_spam IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY reported_at DESC, report_id DESC) = 1
),
training AS (SELECT config, 0 AS model, id, label FROM docs, configs),
scoring AS (SELECT config, 0 AS model, id, label FROM truths SEMI JOIN bags USING (id), configs),
{naive_bayes}
SELECT config, id::BIGINT AS message_id, label, margin, prediction FROM predictions
