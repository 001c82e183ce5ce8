-- uses: clean_rows, nearest_neighborhoods
WITH inside_when_swapped AS (
    SELECT DISTINCT longitude, latitude, true AS swapped
    FROM (SELECT longitude, latitude FROM nearest_neighborhoods), unit_edges
    WHERE tipus_ua = 'BARRI'
    GROUP BY longitude, latitude, unit_id, part
    HAVING count_if((y1 > longitude) != (y2 > longitude)
                    AND latitude - x1 < (x2 - x1) * (longitude - y1) / (y2 - y1)) % 2 = 1
        OR bool_or(x1 = latitude AND y1 = longitude)
)
SELECT municipality,
       CASE WHEN gap IS NULL THEN 'missing' WHEN gap <= 1e-12 THEN 'inside'
            WHEN longitude = 0 AND latitude = 0 THEN 'zero' WHEN swapped THEN 'swapped'
            WHEN gap <= 0.005 THEN 'near' ELSE 'far' END AS verdict,
       count(*) AS n_rows, count(DISTINCT property_code) AS listings
FROM clean_rows
LEFT JOIN nearest_neighborhoods USING (longitude, latitude)
LEFT JOIN inside_when_swapped USING (longitude, latitude)
GROUP BY ALL
