WITH {documents},
terms AS (
    SELECT term, sum(cnt * label)::BIGINT AS spam_count, sum(cnt * (1 - label))::BIGINT AS ham_count
    FROM docs JOIN bags USING (id)
    GROUP BY term
),
weighed AS (
    SELECT *, ln((spam_count + 1) / sum(spam_count + 1) OVER ())
              - ln((ham_count + 1) / sum(ham_count + 1) OVER ()) AS weight
    FROM terms
)
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY direction * (spam_count + 1) / (ham_count + 1), term)::INT AS rank,
       weighed.*
FROM weighed, (VALUES ('spam', -1), ('ham', 1)) AS sides(side, direction)
QUALIFY rank <= 100
