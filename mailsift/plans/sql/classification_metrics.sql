WITH wanted AS (SELECT 'signed' AS mode, {widths} AS width),
{holdout},
{by_config}
SELECT * EXCLUDE (config), {all_metrics} FROM by_config
