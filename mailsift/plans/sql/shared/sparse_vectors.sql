sparse AS (
    SELECT config, id, coalesce(list(feature::INT ORDER BY feature::INT) FILTER (value > 0), []) AS features,
           coalesce(list(value ORDER BY feature::INT) FILTER (value > 0), []) AS counts
    FROM entries
    GROUP BY config, id
)
