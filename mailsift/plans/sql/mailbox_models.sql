WITH wanted AS (SELECT 'lexicon' AS mode, NULL::INT AS width),
{documents},
{vectors},
owners AS (
    SELECT mailbox_id, mailbox_id::VARCHAR AS model
    FROM docs
    WHERE fold != 'set1'
    GROUP BY mailbox_id
    HAVING count(DISTINCT label) = 2
),
training AS (
    SELECT 'lexicon' AS config, 'shared' AS model, id, label FROM docs WHERE fold != 'set1'
    UNION ALL
    SELECT 'lexicon', model, id, label FROM docs JOIN owners USING (mailbox_id) WHERE fold != 'set1'
),
scoring AS (
    SELECT 'lexicon' AS config, coalesce(model, 'shared') AS model, id, label
    FROM docs LEFT JOIN owners USING (mailbox_id)
    WHERE fold = 'set1'
),
{naive_bayes}
SELECT file_path, mailbox_id, label, if(model = 'shared', model, 'own') AS model, margin, prediction
FROM predictions JOIN docs USING (id, label)
