-- uses: unit_rings
SELECT * EXCLUDE (ring, i), ring[i][1] AS x1, ring[i][2] AS y1,
       ring[i % len(ring) + 1][1] AS x2, ring[i % len(ring) + 1][2] AS y2
FROM (SELECT *, generate_subscripts(ring, 1) AS i FROM unit_rings)
