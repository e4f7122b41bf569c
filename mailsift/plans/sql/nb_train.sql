WITH wanted AS (SELECT 'signed' AS mode, {widths} AS width),
{holdout},
features AS (SELECT config, unnest(range(width))::VARCHAR AS feature FROM configs),
{parameters}
SELECT * REPLACE (feature::INT AS feature) FROM parameters
