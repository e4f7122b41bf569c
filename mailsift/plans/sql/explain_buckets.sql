WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
{documents},
{vectors},
weights AS (
    SELECT feature::INT AS feature,
           ln((sum(value * label) + 1) / (sum(sum(value * label)) OVER () + 10000))
           - ln((sum(value * (1 - label)) + 1) / (sum(sum(value * (1 - label))) OVER () + 10000)) AS weight
    FROM entries JOIN docs USING (id)
    GROUP BY 1
),
terms AS (SELECT {bucket} AS feature, term, sum(cnt)::BIGINT AS occurrences FROM bags, configs GROUP BY ALL)
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY occurrences DESC, term)::INT AS rank, term,
       occurrences, weight
FROM terms JOIN weights USING (feature)
QUALIFY rank <= 3
