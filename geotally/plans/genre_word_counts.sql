-- Word counts per corpus folder (second path component; null without two slashes).
WITH t AS (
  SELECT CASE WHEN len(string_split(source_file, '/')) >= 3 THEN string_split(source_file, '/')[2] END AS genre,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM corpus_lines
), w AS (
  SELECT genre, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM t WHERE line <> ''
)
SELECT genre, word, count(*) AS cnt FROM w GROUP BY genre, word
