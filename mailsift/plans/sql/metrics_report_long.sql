WITH wanted AS (FROM (VALUES ('lexicon', NULL), ('signed', 1000)) AS w(mode, width)),
{holdout},
{by_config},
metrics AS (SELECT * EXCLUDE (width), {all_metrics} FROM by_config)
FROM (SELECT config, COLUMNS(* EXCLUDE (config))::DOUBLE FROM metrics)
UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (config))))
