WITH wanted AS (SELECT 'signed' AS mode, {widths} AS width),
{documents},
{vectors},
{sparse_vectors}
SELECT file_path, width, fold, label, features, counts FROM sparse JOIN docs USING (id) JOIN configs USING (config)
