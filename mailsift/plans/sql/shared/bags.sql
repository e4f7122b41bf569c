{tokens},
-- Needs stop_list(word).
bags AS (
    SELECT id, term, count(*) AS cnt
    FROM tokens
    WHERE token NOT IN (FROM stop_list) AND term NOT IN (FROM stop_list)
    GROUP BY ALL
)
