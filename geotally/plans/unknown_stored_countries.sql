-- Stored country values matching no region code exactly, with lines and summed count.
WITH stored AS ({stored_counts})
SELECT country, count(*) AS lines, CAST(sum(cnt) AS BIGINT) AS cnt
FROM stored WHERE country NOT IN (SELECT country FROM country_boxes)
GROUP BY country
