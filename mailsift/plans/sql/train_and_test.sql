WITH wanted AS (FROM (VALUES ('lexicon', NULL), ('signed', 1000)) AS w(mode, width)),
{holdout}
SELECT config, id AS file_path, label, margin, prediction FROM predictions
