WITH {changed_corpus}
FROM corpus
