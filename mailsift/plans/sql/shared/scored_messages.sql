{documents_and_messages},
{vectors},
training AS (SELECT config, 0 AS model, id, label FROM docs, configs),
scoring AS (SELECT config, 0 AS model, id, NULL AS label FROM messages SEMI JOIN bags USING (id), configs),
{naive_bayes}
