-- The 10 most frequent words of each corpus file.
WITH t AS (
  SELECT source_file, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM corpus_lines
), w AS (
  SELECT source_file, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM t WHERE line <> ''
), c AS (SELECT source_file, word, count(*) AS cnt FROM w GROUP BY source_file, word)
SELECT source_file, word, cnt,
       CAST(row_number() OVER (PARTITION BY source_file ORDER BY cnt DESC, word) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
