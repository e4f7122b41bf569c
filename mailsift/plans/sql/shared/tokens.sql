-- Needs texts(id, contents).
tokens AS (
    SELECT *, regexp_replace(lower(token), 's$', '') AS term
    FROM (
        SELECT id, (generate_subscripts(found, 1) - 1)::INT AS position, unnest(found) AS token
        FROM (SELECT id, regexp_extract_all(contents, '[A-Za-z0-9_]+') AS found FROM texts)
    )
)
