-- Each country's 10 best tags by merged stored count.
WITH stored AS ({stored_counts}),
merged AS (SELECT country, tag, CAST(sum(cnt) AS BIGINT) AS cnt FROM stored GROUP BY country, tag)
SELECT country, tag, cnt,
       CAST(row_number() OVER (PARTITION BY country ORDER BY cnt DESC, tag) AS INTEGER) AS rank
FROM merged QUALIFY rank <= 10
