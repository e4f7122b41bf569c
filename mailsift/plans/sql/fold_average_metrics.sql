WITH wanted AS (SELECT 'signed' AS mode, {widths} AS width),
{cross_validation},
by_fold AS (SELECT config, {rates} FROM (SELECT config, model, {cells} FROM predictions GROUP BY ALL)),
long AS (
    SELECT width, unnest(['recall', 'precision', 'f1', 'accuracy']) AS metric,
           unnest([recall, "precision", f1, accuracy]) AS value
    FROM configs LEFT JOIN by_fold USING (config)
)
SELECT width, metric, count(value) AS n_folds, avg(value) AS mean, stddev_pop(value) AS stddev, min(value) AS lowest,
       max(value) AS highest
FROM long
GROUP BY ALL
