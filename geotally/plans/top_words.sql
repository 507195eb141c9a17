-- The 100 most frequent words, ties broken by word bytes.
WITH t AS (
  SELECT regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM corpus_lines
), w AS (
  SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM t WHERE line <> ''
), c AS (SELECT word, count(*) AS cnt FROM w GROUP BY word)
SELECT word, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank
FROM c QUALIFY rank <= 100
