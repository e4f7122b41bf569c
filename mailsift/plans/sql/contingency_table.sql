WITH wanted AS (SELECT 'signed' AS mode, 1000 AS width),
{cross_validation},
classes AS (FROM (VALUES ('spam', 1), ('ham', 0), ('total', 1), ('total', 0)) AS c(name, number))
SELECT guess.name AS predicted, truth.name AS actual, count(id) AS n
FROM classes AS guess CROSS JOIN classes AS truth
LEFT JOIN predictions ON prediction = guess.number AND label = truth.number
GROUP BY ALL
