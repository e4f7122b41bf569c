WITH {documents},
marked AS (
    SELECT fold, id, term, cnt, count(DISTINCT fold) OVER (PARTITION BY term) = 1 AS is_unknown
    FROM docs JOIN bags USING (id)
)
SELECT fold, count(DISTINCT id) AS n_docs, sum(cnt)::BIGINT AS occurrences,
       sum(if(is_unknown, cnt, 0))::BIGINT AS unknown_occurrences,
       count(DISTINCT term) FILTER (is_unknown) AS unknown_terms,
       n_docs - count(DISTINCT id) FILTER (NOT is_unknown) AS blind_docs,
       1 - unknown_occurrences / occurrences AS coverage
FROM marked
GROUP BY fold
