-- Pairs of non-inverted boxes whose closed ranges intersect, with the intersection area.
WITH b AS (SELECT * FROM country_boxes WHERE min_lon <= max_lon AND min_lat <= max_lat)
SELECT a.ordinal AS ordinal_a, a.country AS country_a, c.ordinal AS ordinal_b, c.country AS country_b,
       (least(a.max_lon, c.max_lon) - greatest(a.min_lon, c.min_lon))
         * (least(a.max_lat, c.max_lat) - greatest(a.min_lat, c.min_lat)) AS overlap_area
FROM b a JOIN b c ON a.ordinal < c.ordinal
 AND greatest(a.min_lon, c.min_lon) <= least(a.max_lon, c.max_lon)
 AND greatest(a.min_lat, c.min_lat) <= least(a.max_lat, c.max_lat)
