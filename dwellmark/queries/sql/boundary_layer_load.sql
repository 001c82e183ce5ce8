-- uses: unit_edges
WITH rings AS (
    SELECT unit_id, nom, part, ring_no, count(*) AS n, min(x1) AS west, max(x1) AS east,
           min(y1) AS south, max(y1) AS north, abs(fsum((x2 - x1) * (y1 + y2 - 2 * base))) / 2 AS area
    FROM (SELECT *, min(y1) OVER (PARTITION BY unit_id) AS base FROM unit_edges)
    WHERE tipus_ua = 'BARRI'
    GROUP BY ALL
)
SELECT unit_id, nom, max(part)::INT AS polygons, count_if(ring_no > 1)::INT AS holes,
       sum(n)::INT AS positions, min(west) AS min_longitude, max(east) AS max_longitude,
       min(south) AS min_latitude, max(north) AS max_latitude, sum(if(ring_no = 1, area, -area)) AS area
FROM rings
GROUP BY ALL
