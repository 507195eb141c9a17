-- Accepted stored count lines: country before the first colon, count after the last tab.
WITH t AS (
  SELECT source_file, line_no, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM count_lines
), p AS (
  SELECT source_file, line_no,
         regexp_extract(line, '(?s)^([^:]*):(.*)\t([^\t]*)$', 1) AS country,
         regexp_extract(line, '(?s)^([^:]*):(.*)\t([^\t]*)$', 2) AS tag,
         regexp_replace(regexp_extract(line, '(?s)^([^:]*):(.*)\t([^\t]*)$', 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c,
         regexp_matches(line, '(?s)^([^:]*):(.*)\t([^\t]*)$') AS ok
  FROM t
)
SELECT source_file, line_no, country, tag, CAST(c AS BIGINT) AS cnt
FROM p
WHERE ok AND regexp_matches(c, '^[+-]?[0-9]+$')
  AND TRY_CAST(c AS HUGEINT) BETWEEN -2147483648 AND 2147483647
