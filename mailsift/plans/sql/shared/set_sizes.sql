count(DISTINCT id) AS n_docs, count(DISTINCT id) FILTER (label = 1) AS n_spam,
coalesce(sum(cnt), 0)::BIGINT AS occurrences, count(DISTINCT term) AS distinct_terms
