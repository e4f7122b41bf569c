WITH wanted AS (SELECT 'signed' AS mode, 1000 AS width),
{documents},
{vectors}
SELECT id AS file_path, feature::INT AS feature, value FROM entries WHERE value > 0
