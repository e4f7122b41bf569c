WITH wanted AS (SELECT 'signed' AS mode, {widths} AS width),
{documents},
{vectors},
steps AS (
    SELECT fold AS last_fold, row_number() OVER (ORDER BY fold)::INT AS model
    FROM docs
    WHERE fold != 'set1'
    GROUP BY fold
),
training AS (SELECT config, model, id, label FROM docs, steps, configs WHERE fold != 'set1' AND fold <= last_fold),
scoring AS (SELECT config, model, id, label FROM docs, steps, configs WHERE fold = 'set1'),
{naive_bayes},
results AS (
    SELECT width, model AS n_folds, (n1 + n0)::BIGINT AS training_docs, {cells}
    FROM models LEFT JOIN predictions USING (width, model)
    GROUP BY ALL
)
SELECT *, {f_measure} AS f1 FROM results
