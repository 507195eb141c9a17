-- Each country's 10 best stored lines, unmerged, by count then tag bytes.
WITH stored AS ({stored_counts})
SELECT country, tag, cnt,
       CAST(row_number() OVER (PARTITION BY country ORDER BY cnt DESC, tag) AS INTEGER) AS rank
FROM stored QUALIFY rank <= 10
