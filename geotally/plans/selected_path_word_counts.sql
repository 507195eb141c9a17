-- Word counts over the rows of each listed path prefix, a row counted once per matching listing.
WITH listed AS (
  SELECT * FROM (VALUES ('corpus/news/'), ('corpus/letters/'), ('corpus/news/')) v(prefix)
), sel AS (
  SELECT c.value FROM corpus_lines c JOIN listed l ON starts_with(c.source_file, l.prefix)
), t AS (
  SELECT regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM sel
), w AS (
  SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM t WHERE line <> ''
)
SELECT word, count(*) AS cnt FROM w GROUP BY word
