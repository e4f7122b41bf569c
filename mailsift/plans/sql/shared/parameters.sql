-- Needs features(config, feature): every feature of each model, used or not.
parameters AS (
    SELECT width, label, feature, if(label = 1, n1, n0)::BIGINT AS n_docs,
           ln((n_docs + 1) / (n1 + n0 + sign(n1) + sign(n0))) AS log_prior,
           coalesce(if(label = 1, s1, s0), 0)::BIGINT AS feature_sum,
           ln((feature_sum + 1) / (if(label = 1, t1, t0) + m)) AS log_theta
    FROM models JOIN features USING (config) LEFT JOIN sums USING (config, model, feature),
         (VALUES (0), (1)) AS l(label)
    WHERE n_docs > 0
)
