WITH wanted AS (SELECT 'lexicon' AS mode, NULL::INT AS width),
{cross_validation},
results AS (
    SELECT fold, coalesce(m, 0) AS lexicon_size, {cells}
    FROM folds LEFT JOIN models ON models.model = fold LEFT JOIN predictions ON predictions.model = fold
    WHERE fold != 'set1'
    GROUP BY ALL
)
SELECT *, {rates} FROM results
