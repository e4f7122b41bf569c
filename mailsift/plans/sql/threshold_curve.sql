WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
{cross_validation},
levelled AS (SELECT label, round(1000 * margin)::BIGINT AS own FROM predictions WHERE margin IS NOT NULL),
calls AS (
    SELECT level, label, (own >= level)::INT AS prediction FROM levelled, (SELECT DISTINCT own AS level FROM levelled)
)
SELECT * EXCLUDE (f1, accuracy), coalesce(fp / nullif(fp + tn, 0), 0) AS fp_rate
FROM (SELECT *, {rates} FROM (SELECT level, {cells} FROM calls GROUP BY level))
