WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
{documents},
{vectors},
{sparse_vectors}
SELECT file_path, if(fold = 'set1', 'test', 'train') AS role, label::DOUBLE AS label, 10000 AS size, features,
       counts::DOUBLE[] AS weights
FROM sparse JOIN docs USING (id)
