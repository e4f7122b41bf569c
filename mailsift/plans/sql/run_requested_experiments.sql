WITH {mail_files},
{stop_words},
texts AS (FROM files),
{tokens},
requests AS (
    SELECT request_id AS config, stop_file, fold AS test_fold, feature_mode AS mode, 1::DOUBLE AS a,
           if(mode = 'lexicon', NULL, r.width) AS width,
           CASE WHEN coalesce(mode, '') NOT IN ('signed', 'unsigned', 'lexicon') THEN 'bad_mode'
                WHEN mode != 'lexicon' AND (r.width IS NULL OR r.width < 1) THEN 'bad_width'
                WHEN stop_file IS NOT NULL AND stop_file NOT IN (SELECT stop_file FROM stop_lines) THEN 'bad_stop_file'
                WHEN fold IS NULL THEN 'bad_test_index'
                ELSE 'ok'
           END AS status
    FROM run_requests AS r LEFT JOIN folds ON fold_idx = coalesce(test_index, 0)
),
configs AS (FROM requests WHERE status = 'ok'),
entries AS (
    SELECT config, id, coalesce({bucket}::VARCHAR, term) AS feature, abs(sum(if(mode = 'signed', {sign}, 1))) AS value
    FROM (FROM tokens, configs) AS t
    ANTI JOIN stop_words AS written ON written.stop_file = t.stop_file AND written.word = token
    ANTI JOIN stop_words AS normalised ON normalised.stop_file = t.stop_file AND normalised.word = term
    GROUP BY ALL
),
scoring AS (SELECT DISTINCT config, fold AS model, id, label FROM entries JOIN files USING (id)),
splits AS (
    SELECT config, fold, test_fold,
           if(fold = test_fold, max(fold) FILTER (fold != test_fold) OVER (PARTITION BY config), fold) AS left_out
    FROM folds, configs
),
training AS (
    SELECT config, fold AS model, id, label
    FROM scoring JOIN splits USING (config)
    WHERE scoring.model NOT IN (test_fold, left_out)
),
{naive_bayes},
results AS (
    SELECT config, is_test, {cells}
    FROM (FROM configs, (VALUES (true), (false)) AS s(is_test))
    LEFT JOIN (
        SELECT config, label, prediction, model = test_fold AS is_test FROM predictions JOIN configs USING (config)
    ) USING (config, is_test)
    GROUP BY ALL
)
SELECT r.config AS request_id, status,
       s.tp AS summary_tp, s.fp AS summary_fp, s.fn AS summary_fn, s.tn AS summary_tn,
       t.tp AS test_tp, t.fp AS test_fp, t.fn AS test_fn, t.tn AS test_tn
FROM requests AS r
LEFT JOIN results AS s ON s.config = r.config AND NOT s.is_test
LEFT JOIN results AS t ON t.config = r.config AND t.is_test
