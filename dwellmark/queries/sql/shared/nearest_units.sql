-- Every position against every edge, for each kind of unit.
-- uses: unit_edges
WITH offsets AS (
    SELECT *, x2 - x1 AS dx, y2 - y1 AS dy, longitude - x1 AS px, latitude - y1 AS py,
           CASE WHEN dx = 0 AND dy = 0 THEN 0
                ELSE least(1, greatest(0, (px * dx + py * dy) / (dx * dx + dy * dy))) END AS t
    FROM (SELECT DISTINCT longitude, latitude FROM listings
          WHERE isfinite(longitude) AND isfinite(latitude)), unit_edges
), distances AS (
    SELECT tipus_ua, longitude, latitude, unit_id, any_value(nom) AS nom,
           CASE WHEN count_if((y1 > latitude) != (y2 > latitude) AND px < dx * py / dy) % 2 = 1 THEN 0
                ELSE sqrt(min((px - t * dx) * (px - t * dx) + (py - t * dy) * (py - t * dy))) END AS gap
    FROM offsets
    GROUP BY tipus_ua, longitude, latitude, unit_id, part
)
SELECT tipus_ua, longitude, latitude, min(unit_id) AS unit_id, arg_min_null(nom, unit_id) AS nom,
       min(gap) AS gap
FROM (FROM distances QUALIFY gap <= min(gap) OVER (PARTITION BY tipus_ua, longitude, latitude) + 1e-12)
GROUP BY tipus_ua, longitude, latitude
