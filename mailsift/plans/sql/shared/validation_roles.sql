training AS (
    SELECT config, folds.fold AS model, id, label
    FROM docs, folds, configs
    WHERE folds.fold != 'set1' AND docs.fold NOT IN ('set1', folds.fold)
),
scoring AS (SELECT config, fold AS model, id, label FROM docs, configs WHERE fold != 'set1')
