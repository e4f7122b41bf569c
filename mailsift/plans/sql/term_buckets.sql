WITH {documents}
SELECT DISTINCT term, width, {bucket} AS feature, {sign} AS sign FROM bags, (SELECT {widths} AS width)
