WITH {documents}
SELECT id AS file_path, term, cnt FROM bags
