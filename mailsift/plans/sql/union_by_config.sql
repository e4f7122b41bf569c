WITH corpus AS (
    SELECT file_path, contents, [100, 300] AS widths FROM mail_files
    UNION ALL
    SELECT file_path, contents, [300, 1000] FROM file_changes WHERE NOT is_removal
),
{files},
{basic_stop_list},
texts AS MATERIALIZED (SELECT * REPLACE (row_number() OVER () AS id) FROM files),
{bags},
wanted AS (SELECT 'signed' AS mode, unnest([100, 300, 1000]) AS width),
{vectors}
SELECT width, fold, label, count(DISTINCT id) AS examples, count(DISTINCT file_path) AS distinct_paths,
       sum(value)::BIGINT AS value_sum
FROM entries JOIN texts USING (id) JOIN configs USING (config)
WHERE list_contains(widths, width)
GROUP BY ALL
