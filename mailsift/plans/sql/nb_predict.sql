WITH wanted AS (SELECT 'signed' AS mode, 3000 AS width),
{holdout}
SELECT id AS file_path, label, margin, prediction FROM predictions
