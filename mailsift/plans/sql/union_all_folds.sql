WITH wanted AS (SELECT 'signed' AS mode, {widths} AS width),
{documents},
{vectors},
classes AS (
    SELECT width, label, count(DISTINCT fold) AS n_folds, count(DISTINCT id) AS n_docs, sum(value)::BIGINT AS total,
           count(DISTINCT feature) FILTER (value > 0) AS used_features
    FROM entries JOIN docs USING (id) JOIN configs USING (config)
    GROUP BY ALL
)
SELECT *, ln((n_docs + 1) / sum(n_docs + 1) OVER (PARTITION BY width)) AS log_prior FROM classes
