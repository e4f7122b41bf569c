files AS (
    SELECT *, file_path AS id, split_part(file_path, '/', 1) AS fold, split_part(file_path, '/', 2) AS name,
           contains(split_part(file_path, '/', 2), 'spmsg')::INT AS label
    FROM corpus
    WHERE len(string_split(file_path, '/')) = 2
),
folds AS (SELECT fold, (row_number() OVER (ORDER BY fold) - 1)::INT AS fold_idx FROM files GROUP BY fold)
