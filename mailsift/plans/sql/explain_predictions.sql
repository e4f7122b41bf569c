WITH wanted AS (SELECT 'lexicon' AS mode, NULL::INT AS width),
{holdout}
SELECT id AS file_path, row_number() OVER (PARTITION BY id ORDER BY round(abs(weight), 6) DESC, feature)::INT AS rank,
       feature AS term, if(abs(weight) <= 1e-9, 0, weight) AS contribution, label, prediction
FROM evidence JOIN predictions USING (id)
WHERE margin IS NOT NULL
QUALIFY rank <= 3
