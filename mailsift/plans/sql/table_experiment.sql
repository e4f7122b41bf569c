WITH texts AS (
    SELECT doc_id AS id, (doc_id % 10 + 10) % 10 AS fold, toxic AS label, text AS contents
    FROM documents JOIN labels USING (doc_id)
    WHERE toxic IN (0, 1)
),
stop_list AS (SELECT unnest(['a', 'and', 'de', 'der', 'in', 'is', 'la', 'of', 'the', 'this', 'to'])),
{bags},
docs AS (FROM texts SEMI JOIN bags USING (id)),
folds AS (SELECT unnest(range(10)) AS fold),
test AS (SELECT 0 AS test_fold, 'signed' AS mode),
{experiment}
SELECT * EXCLUDE (fold) FROM results WHERE stage != 'validation'
