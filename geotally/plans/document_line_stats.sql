-- Lines and blank lines of document texts split at LF, CR or CRLF.
WITH l AS (
  SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS value FROM documents WHERE text IS NOT NULL
)
SELECT count(*) AS lines,
       count(*) FILTER (WHERE regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS empty_lines
FROM l
