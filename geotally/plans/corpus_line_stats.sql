-- All corpus lines and those blank after trimming code points up to U+0020.
SELECT count(*) AS lines,
       count(*) FILTER (WHERE regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS empty_lines
FROM corpus_lines
