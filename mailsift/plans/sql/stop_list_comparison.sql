WITH {mail_files},
{stop_words},
texts AS (FROM files),
{tokens},
configs AS (
    SELECT coalesce('file:' || stop_file, 'none') AS config, stop_file, 3000 AS width, 1::DOUBLE AS a
    FROM (SELECT stop_file FROM stop_lines UNION SELECT NULL)
),
entries AS (
    SELECT config, id, {bucket} AS feature, abs(sum({sign})) AS value, count(*) AS uses
    FROM (FROM tokens, configs) AS t
    ANTI JOIN stop_words AS written ON written.stop_file = t.stop_file AND written.word = token
    ANTI JOIN stop_words AS normalised ON normalised.stop_file = t.stop_file AND normalised.word = term
    GROUP BY ALL
),
docs AS (
    SELECT config, 0 AS model, id, label, fold, sum(uses) AS length FROM entries JOIN files USING (id) GROUP BY ALL
),
training AS (FROM docs WHERE fold != 'set1'),
scoring AS (FROM docs WHERE fold = 'set1'),
{naive_bayes},
{by_config}
SELECT config AS stop_list, count(id) AS training_docs, coalesce(sum(length), 0)::BIGINT AS occurrences, tp, fp, fn, tn,
       {f_measure} AS f1
FROM by_config LEFT JOIN training USING (config)
GROUP BY ALL
