WITH wanted AS (FROM (VALUES ('lexicon', NULL), ('signed', 1000)) AS w(mode, width)),
{holdout},
{by_config}
SELECT config, concat_ws(chr(9), coalesce(width::VARCHAR, 'L'), if(width IS NULL, '', '1'), {line_fields}) AS line
FROM (SELECT *, {rates} FROM by_config)
