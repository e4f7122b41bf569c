WITH {documents},
classes AS (SELECT sum(label) AS spam, sum(1 - label) AS ham FROM docs WHERE fold != 'set1'),
tables AS (
    SELECT term, sum(label) AS a, sum(1 - label) AS b, spam - a AS c, ham - b AS d
    FROM docs JOIN bags USING (id), classes
    WHERE fold != 'set1'
    GROUP BY term, spam, ham
),
scored AS (
    SELECT term, (a + b + c + d) * (a * d - b * c) * (a * d - b * c)
                 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi
    FROM tables
),
ranked AS (SELECT term, row_number() OVER (ORDER BY round(coalesce(chi, 0), 6) DESC, term) AS rank FROM scored),
configs AS (SELECT {widths} AS config, NULL::INT AS width, 1::DOUBLE AS a),
entries AS (
    SELECT config, id, term AS feature, cnt AS value FROM bags JOIN ranked USING (term), configs WHERE rank <= config
),
{holdout_roles},
{naive_bayes},
{by_config}
SELECT config AS size, least(config, (SELECT count(*) FROM ranked)) AS n_features, tp, fp, fn, tn, {f_measure} AS f1
FROM by_config
