WITH wanted AS (SELECT 'lexicon' AS mode, NULL::INT AS width),
{holdout},
features AS (SELECT config, feature FROM sums),
{parameters}
SELECT label, feature AS term, n_docs, log_prior, feature_sum, log_theta FROM parameters
