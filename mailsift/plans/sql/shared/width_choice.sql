-- Needs tests(test_fold). The model that leaves out a test fold and a fold scores that fold.
wanted AS (SELECT 'signed' AS mode, {widths} AS width),
{vectors},
training AS (
    SELECT config, [test_fold, folds.fold] AS model, id, label
    FROM docs, tests, folds, configs
    WHERE docs.fold NOT IN (test_fold, folds.fold)
),
scoring AS (SELECT config, [test_fold, fold] AS model, id, label FROM docs, tests, configs),
{naive_bayes},
results AS (
    SELECT test_fold, is_test, grid.width, {cells}
    FROM (FROM tests, configs, (VALUES (true), (false)) AS s(is_test)) AS grid
    LEFT JOIN (SELECT *, model[1] AS test_fold, model[1] = model[2] AS is_test FROM predictions)
        USING (config, test_fold, is_test)
    GROUP BY ALL
),
chosen AS (
    SELECT test_fold, width, validation_f1, tp, fp, fn, tn
    FROM (SELECT test_fold, width, {f_measure} AS validation_f1 FROM results WHERE NOT is_test)
    JOIN (FROM results WHERE is_test) USING (test_fold, width)
    QUALIFY row_number() OVER (PARTITION BY test_fold ORDER BY validation_f1 DESC, width) = 1
)
