-- Lines, blank lines, word tokens and distinct words of the corpus.
WITH t AS (
  SELECT regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM corpus_lines
), w AS (
  SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM t WHERE line <> ''
)
SELECT (SELECT count(*) FROM t) AS lines,
       (SELECT count(*) FROM t WHERE line = '') AS empty_lines,
       (SELECT count(*) FROM w) AS tokens,
       (SELECT count(DISTINCT word) FROM w) AS distinct_words
