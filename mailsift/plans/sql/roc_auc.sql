WITH wanted AS (SELECT 'signed' AS mode, {widths} AS width),
{cross_validation},
scored AS (SELECT config, label, round(margin, 6) AS score FROM predictions WHERE margin IS NOT NULL),
pairs AS (
    SELECT config, avg((sign(spam.score - ham.score) + 1) / 2) AS auc
    FROM scored AS spam JOIN scored AS ham USING (config)
    WHERE spam.label = 1 AND ham.label = 0
    GROUP BY config
)
SELECT width, count(*) FILTER (label = 1) AS n_spam, count(*) FILTER (label = 0) AS n_ham, auc
FROM configs LEFT JOIN scored USING (config) LEFT JOIN pairs USING (config)
GROUP BY width, auc
