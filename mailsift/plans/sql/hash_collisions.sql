WITH wanted AS (SELECT 'signed' AS mode, {widths} AS width),
{documents},
{vectors},
buckets AS (SELECT config, {bucket}, count(DISTINCT term) AS terms, sum(cnt) AS uses FROM bags, configs GROUP BY ALL),
surviving AS (SELECT config, sum(value) AS kept FROM entries GROUP BY ALL)
SELECT width, coalesce(sum(terms), 0)::BIGINT AS distinct_terms, count(terms) AS used_buckets,
       coalesce(sum(terms) FILTER (terms > 1), 0)::BIGINT AS colliding_terms, coalesce(max(terms), 0) AS largest_bucket,
       coalesce(sum(uses), 0)::BIGINT AS occurrences, coalesce(sum(uses) - max(kept), 0)::BIGINT AS cancelled
FROM configs LEFT JOIN buckets USING (config) LEFT JOIN surviving USING (config)
GROUP BY width
