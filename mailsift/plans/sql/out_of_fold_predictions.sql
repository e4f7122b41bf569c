WITH wanted AS (SELECT 'signed' AS mode, {widths} AS width),
{cross_validation}
SELECT id AS file_path, width, model AS fold, label, margin, prediction FROM predictions
