WITH wanted AS (
    SELECT mode, {widths} AS width FROM (VALUES ('signed'), ('unsigned')) AS m(mode) UNION ALL SELECT 'lexicon', NULL
),
{cross_validation},
{by_config}
SELECT config, tp, fp, fn, tn, f1, accuracy FROM (SELECT *, {rates} FROM by_config)
