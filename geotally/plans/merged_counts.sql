-- One 64-bit total and line count per stored (country, tag).
WITH stored AS ({stored_counts})
SELECT country, tag, CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS lines FROM stored GROUP BY country, tag
