WITH {mail_files}
SELECT file_path, fold, if(fold_idx = 0, 'test', 'train') AS role, label, strlen(contents) AS n_bytes
FROM files JOIN folds USING (fold)
