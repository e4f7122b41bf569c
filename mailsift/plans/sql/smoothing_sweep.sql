WITH {documents},
configs AS (
    SELECT config, config::DOUBLE AS a, NULL::INT AS width FROM (VALUES ('0.01'), ('0.1'), ('1'), ('10')) AS c(config)
),
entries AS (SELECT config, id, term AS feature, cnt AS value FROM bags, configs),
{validation_roles},
{naive_bayes},
{by_config}
SELECT config AS smoothing, tp, fp, fn, tn, {f_measure} AS f1 FROM by_config
