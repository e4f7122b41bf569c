WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
{documents},
{vectors},
training AS (SELECT config, folds.fold AS model, id, label FROM docs, folds, configs WHERE docs.fold != folds.fold),
scoring AS (SELECT config, fold AS model, id, label FROM docs, configs),
{naive_bayes}
SELECT id AS file_path, label, abs(margin) AS doubt FROM predictions WHERE prediction != label AND doubt >= 10
