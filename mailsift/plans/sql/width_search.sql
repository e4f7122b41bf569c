WITH wanted AS (SELECT 'signed' AS mode, (100 << unnest(range(14)))::INT AS width),
{cross_validation},
{by_config},
tried AS (
    SELECT width, fp + fn AS errors, coalesce(fp + fn < min(fp + fn) OVER earlier, true) AS improved
    FROM by_config
    WINDOW earlier AS (ORDER BY width ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
stalled AS (SELECT width FROM tried QUALIFY NOT improved AND NOT lag(improved) OVER (ORDER BY width))
FROM tried WHERE width <= ALL (FROM stalled)
