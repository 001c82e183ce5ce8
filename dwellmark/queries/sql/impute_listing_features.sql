-- uses: clean_rows
WITH known AS (
    SELECT property_code, folder, property_type,
           try_cast(regexp_extract(COLUMNS(['floor', 'distance']), '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INT),
           try_cast(trunc(COLUMNS(['size', 'rooms', 'bathrooms'])) AS INT)
    FROM clean_rows
), means AS (
    SELECT property_type, grouping(property_type) = 1 AS overall,
           trunc(avg(COLUMNS(['floor', 'distance', 'size', 'rooms', 'bathrooms'])))::INT
    FROM known
    GROUP BY ROLLUP (property_type)
), completed AS (
    SELECT property_code, folder, coalesce(k.floor, t.floor, a.floor) AS floor,
           coalesce(k.distance, t.distance, a.distance) AS distance,
           coalesce(k.size, t.size, a.size) AS size, coalesce(k.rooms, t.rooms, a.rooms) AS rooms,
           coalesce(k.bathrooms, t.bathrooms, a.bathrooms) AS bathrooms,
           list_count([k.floor, k.distance, k.size, k.rooms, k.bathrooms]) AS had
    FROM known k LEFT JOIN means t USING (property_type) JOIN means a ON a.overall
)
SELECT * EXCLUDE (had), (list_count([floor, distance, size, rooms, bathrooms]) - had)::INT AS filled
FROM completed
