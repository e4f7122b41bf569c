WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
{documents},
{vectors}
SELECT true AS signed, 10000 AS width,
       count(DISTINCT id) FILTER (label = 1) AS spam_docs, count(DISTINCT id) FILTER (label = 0) AS ham_docs,
       sum(value * label)::BIGINT AS spam_total, sum(value * (1 - label))::BIGINT AS ham_total,
       10000::BIGINT AS n_features
FROM docs JOIN entries USING (id)
HAVING count(*) > 0
