WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
{documents},
{vectors},
scoring AS (SELECT config, strftime(modified_at, '%Y-%m') AS model, id, label FROM docs, configs),
training AS (
    SELECT config, months.model, id, label
    FROM scoring JOIN (SELECT DISTINCT model FROM scoring) AS months ON scoring.model < months.model
),
{naive_bayes},
results AS (
    SELECT model AS month, (n1 + n0)::BIGINT AS training_docs, {cells}
    FROM predictions JOIN models USING (model)
    GROUP BY ALL
)
SELECT *, {f_measure} AS f1 FROM results
