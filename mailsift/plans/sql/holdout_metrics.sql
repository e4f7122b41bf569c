WITH wanted AS (SELECT 'signed' AS mode, {widths} AS width),
{documents},
{vectors},
finals AS (
    SELECT 'refit' AS model, 'set1' AS left_out UNION ALL SELECT 'last_fold', max(fold) FROM folds WHERE fold != 'set1'
),
training AS (SELECT config, model, id, label FROM docs, configs, finals WHERE fold NOT IN ('set1', left_out)),
scoring AS (SELECT config, model, id, label FROM docs, configs, finals WHERE fold = 'set1'),
{naive_bayes},
results AS (
    SELECT model AS final_model, configs.width, {cells}
    FROM finals CROSS JOIN configs LEFT JOIN predictions USING (config, model)
    GROUP BY ALL
)
SELECT *, {rates} FROM results
