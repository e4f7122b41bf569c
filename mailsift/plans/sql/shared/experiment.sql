-- Needs test(test_fold).
wanted AS (SELECT mode, {widths} AS width FROM test),
{vectors},
splits AS (
    SELECT fold AS model, test_fold,
           if(fold = test_fold, max(fold) FILTER (fold != test_fold) OVER (), fold) AS left_out
    FROM folds, test
),
training AS (SELECT config, model, id, label FROM docs, splits, configs WHERE fold NOT IN (test_fold, left_out)),
scoring AS (SELECT config, fold AS model, id, label FROM docs, configs),
{naive_bayes},
stages AS (
    SELECT model, if(model = test_fold, 'test', 'validation') AS stage, model::VARCHAR AS fold FROM splits
    UNION ALL
    SELECT model, 'summary', 'all' FROM splits WHERE model != test_fold
),
results AS (
    SELECT stage, fold, configs.width, {cells}
    FROM stages CROSS JOIN configs LEFT JOIN predictions USING (config, model)
    GROUP BY ALL
)
