WITH {documents},
configs AS (SELECT 'supplied' AS config, greatest(count(*), 1) AS width, 1::DOUBLE AS a FROM word_list),
-- Unlisted terms stay with the value 0, so that a document without a match still has an entry.
entries AS (
    SELECT config, id, term AS feature, if(term IN (SELECT word FROM word_list), cnt, 0) AS value FROM bags, configs
),
{holdout_roles},
{naive_bayes}
SELECT id AS file_path, label, sum(value)::BIGINT AS matched, margin, prediction
FROM predictions JOIN entries USING (id)
GROUP BY ALL
