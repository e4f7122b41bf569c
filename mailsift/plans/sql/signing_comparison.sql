WITH wanted AS (SELECT mode, {widths} AS width FROM (VALUES ('signed'), ('unsigned')) AS m(mode)),
{cross_validation},
outcomes AS (
    SELECT mode, configs.width, id, prediction = label AS is_right FROM predictions JOIN configs USING (config)
),
paired AS (
    SELECT width, s.is_right AS with_signs, u.is_right AS without_signs
    FROM outcomes AS s JOIN outcomes AS u USING (width, id)
    WHERE s.mode = 'signed' AND u.mode = 'unsigned'
)
SELECT width, count(*) FILTER (with_signs AND without_signs) AS both_right,
       count(*) FILTER (with_signs AND NOT without_signs) AS only_signed,
       count(*) FILTER (NOT with_signs AND without_signs) AS only_unsigned,
       count(*) FILTER (NOT with_signs AND NOT without_signs) AS both_wrong,
       coalesce(pow(only_signed - only_unsigned, 2) / nullif(only_signed + only_unsigned, 0), 0) AS statistic
FROM (SELECT {widths} AS width) LEFT JOIN paired USING (width)
GROUP BY width
