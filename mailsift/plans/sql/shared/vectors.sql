-- Needs wanted(mode, width), with a null width for the lexicon.
configs AS (SELECT *, concat_ws('_', mode, width) AS config, 1::DOUBLE AS a FROM wanted),
entries AS (
    SELECT config, id, coalesce({bucket}::VARCHAR, term) AS feature,
           abs(sum(cnt * if(mode = 'signed', {sign}, 1)))::BIGINT AS value
    FROM bags, configs
    GROUP BY ALL
)
