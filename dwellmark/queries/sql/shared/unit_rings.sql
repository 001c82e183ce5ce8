WITH shapes AS (
    SELECT unit_id, tipus_ua, nom,
           CASE shape ->> 'type'
               WHEN 'Polygon' THEN [try_cast(shape -> 'coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN try_cast(shape -> 'coordinates' AS DOUBLE[][][][])
           END AS polygons
    FROM (SELECT *, try_cast(geometry AS JSON) AS shape FROM boundaries)
), parts AS (
    SELECT unit_id, tipus_ua, nom, generate_subscripts(polygons, 1) AS part, unnest(polygons) AS rings
    FROM shapes
)
SELECT unit_id, tipus_ua, nom, part, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring
FROM parts
