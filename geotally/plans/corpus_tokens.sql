-- One row per word token of each corpus line with its 1-based position.
WITH t AS (
  SELECT source_file, line_no, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM corpus_lines
), a AS (
  SELECT source_file, line_no, regexp_split_to_array(line, '[ \t\n\r\f]+') AS words FROM t WHERE line <> ''
)
SELECT source_file, line_no, CAST(generate_subscripts(words, 1) AS INTEGER) AS pos, unnest(words) AS word FROM a
