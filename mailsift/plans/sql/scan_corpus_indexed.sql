WITH {mail_files}
SELECT file_path, fold, fold_idx, name, label FROM files JOIN folds USING (fold)
