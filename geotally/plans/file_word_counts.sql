-- Word counts per corpus file.
WITH t AS (
  SELECT source_file, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM corpus_lines
), w AS (
  SELECT source_file, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM t WHERE line <> ''
)
SELECT source_file, word, count(*) AS cnt FROM w GROUP BY source_file, word
