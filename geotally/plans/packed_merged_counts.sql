-- Each country's 10 best non-empty tags by merged count, packed as 'tag:n, tag:n'.
WITH stored AS ({stored_counts}),
merged AS (SELECT country, tag, CAST(sum(cnt) AS BIGINT) AS cnt FROM stored WHERE tag <> '' GROUP BY country, tag),
ranked AS (
  SELECT country, tag, cnt, row_number() OVER (PARTITION BY country ORDER BY cnt DESC, tag) AS rank
  FROM merged QUALIFY rank <= 10
)
SELECT country, string_agg(tag || ':' || CAST(cnt AS VARCHAR), ', ' ORDER BY rank) AS top_tags
FROM ranked GROUP BY country
