WITH counts_before AS (
    WITH {documents}
    SELECT label, term, sum(cnt) AS earlier FROM docs JOIN bags USING (id) GROUP BY ALL
),
{changed_corpus},
{files},
{file_bags},
counts_after AS (SELECT label, term, sum(cnt)::BIGINT AS feature_sum FROM docs JOIN bags USING (id) GROUP BY ALL)
SELECT label, term, feature_sum, (feature_sum - coalesce(earlier, 0))::BIGINT AS delta, n_docs
FROM counts_after
LEFT JOIN counts_before USING (label, term)
JOIN (SELECT label, count(*) AS n_docs FROM docs GROUP BY label) USING (label)
