-- The region table with point and inverted flags.
SELECT ordinal, country, min_lon, min_lat, max_lon, max_lat, centre_lon, centre_lat,
       (min_lon = max_lon AND min_lat = max_lat) AS is_point,
       (min_lon > max_lon OR min_lat > max_lat) AS is_inverted
FROM country_boxes
