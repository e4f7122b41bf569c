WITH {documents}
SELECT term, {sign} AS sign, sum(cnt)::BIGINT AS occurrences FROM bags GROUP BY term
