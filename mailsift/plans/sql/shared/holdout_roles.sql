training AS (SELECT config, 0 AS model, id, label FROM docs, configs WHERE fold != 'set1'),
scoring AS (SELECT config, 0 AS model, id, label FROM docs, configs WHERE fold = 'set1')
