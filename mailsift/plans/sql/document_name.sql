SELECT file_path, string_split(file_path, '/')[-1] AS name FROM mail_files
