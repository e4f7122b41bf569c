WITH {documents},
classes AS (SELECT label AS class, count(*) AS n FROM docs WHERE fold != 'set1' GROUP BY ALL),
seen AS (SELECT label AS class, term, count(*) AS d FROM docs JOIN bags USING (id) WHERE fold != 'set1' GROUP BY ALL),
chances AS (
    SELECT class, n, term, (coalesce(d, 0) + 1) / (n + 2) AS p
    FROM classes CROSS JOIN (SELECT DISTINCT term FROM seen) LEFT JOIN seen USING (class, term)
),
scores AS (
    SELECT id, label, class, ln(n + 1) + fsum(ln(if(cnt IS NULL, 1 - p, p))) AS score
    FROM (SELECT id, label FROM docs WHERE fold = 'set1') CROSS JOIN chances LEFT JOIN bags USING (id, term)
    GROUP BY id, label, class, n
),
leads AS (
    SELECT id, label, max(score) FILTER (class = 1) - max(score) FILTER (class = 0) AS spam_lead,
           max(class) AS top_class
    FROM scores
    GROUP BY id, label
)
SELECT id AS file_path, label, if(abs(spam_lead) <= 1e-9, 0, spam_lead) AS margin,
       coalesce((margin > 0)::INT, top_class) AS prediction
FROM leads
