WITH wanted AS (SELECT 'signed' AS mode, {widths} AS width),
{documents},
{vectors},
runs AS (FROM (VALUES (1, 'set1'), (2, 'set2'), (3, 'set1')) AS r(run, model)),
training AS (SELECT DISTINCT config, model, id, label FROM docs, runs, configs WHERE fold != model),
scoring AS (SELECT config, fold AS model, id, label FROM docs, configs),
{naive_bayes}
SELECT model AS test_fold, configs.width, {cells}
FROM runs CROSS JOIN configs LEFT JOIN predictions USING (config, model)
GROUP BY run, model, configs.width
