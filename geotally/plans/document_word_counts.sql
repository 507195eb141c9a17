-- Word counts over document texts split into lines at LF, CR or CRLF.
WITH l AS (
  SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS value FROM documents WHERE text IS NOT NULL
), t AS (
  SELECT regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM l
), w AS (
  SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM t WHERE line <> ''
)
SELECT word, count(*) AS cnt FROM w GROUP BY word
