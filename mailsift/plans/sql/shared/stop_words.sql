stop_words AS (SELECT stop_file, unnest(regexp_split_to_array(line_text, '[^A-Za-z0-9_]+')) AS word FROM stop_lines)
