SELECT file_path, contains(string_split(file_path, '/')[-1], 'spmsg')::INT AS label FROM mail_files
