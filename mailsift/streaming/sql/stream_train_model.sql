WITH wanted AS (SELECT 'signed' AS mode, 1000 AS width),
{changed_corpus},
{files},
{file_bags},
{vectors},
training AS (SELECT config, 0 AS model, id, label FROM docs, configs),
scoring AS (FROM training),
{naive_bayes},
features AS (SELECT config, unnest(range(width))::VARCHAR AS feature FROM configs),
{parameters}
SELECT label, feature::INT AS feature, n_docs, feature_sum, log_theta FROM parameters
