WITH wanted AS (SELECT unnest(['signed', 'unsigned']) AS mode, 100 AS width),
{documents},
{vectors},
slots AS (SELECT config, mode, id, label, unnest(range(width))::VARCHAR AS feature FROM docs, configs)
SELECT id AS file_path, mode, label, list(coalesce(value, 0) ORDER BY feature::INT) AS vector
FROM slots LEFT JOIN entries USING (config, id, feature)
GROUP BY ALL
