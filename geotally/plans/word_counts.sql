-- Occurrences of each word over all corpus lines (trim up to U+0020, split on space, tab, LF, CR, FF).
WITH t AS (
  SELECT regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM corpus_lines
), w AS (
  SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM t WHERE line <> ''
)
SELECT word, count(*) AS cnt FROM w GROUP BY word
