WITH {documents},
splits AS (
    SELECT fold AS validation_fold, unnest(['train', 'validation', 'test']) AS role FROM folds WHERE fold != 'set1'
),
members AS (
    SELECT folds.fold AS validation_fold, id, label, term, cnt,
           CASE docs.fold WHEN 'set1' THEN 'test' WHEN folds.fold THEN 'validation' ELSE 'train' END AS role
    FROM docs JOIN bags USING (id), folds
)
SELECT validation_fold, role, {set_sizes} FROM splits LEFT JOIN members USING (validation_fold, role) GROUP BY ALL
