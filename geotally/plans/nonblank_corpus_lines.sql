-- Non-blank corpus lines, trimmed of code points up to U+0020.
SELECT source_file, line_no, line FROM (
  SELECT source_file, line_no, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM corpus_lines
) WHERE line <> ''
