WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
{cross_validation},
scored AS (SELECT label, round(margin, 6) AS score FROM predictions WHERE margin IS NOT NULL),
cutoffs AS (
    SELECT budget, ham[budget * len(ham) // 1000 + 1] AS threshold
    FROM (SELECT list(score ORDER BY score DESC) AS ham FROM scored WHERE label = 0),
         (VALUES (1), (10), (50)) AS b(budget)
    WHERE ham IS NOT NULL
)
SELECT budget, threshold, {cells}
FROM (SELECT *, (score > threshold)::INT AS prediction FROM cutoffs, scored)
GROUP BY ALL
