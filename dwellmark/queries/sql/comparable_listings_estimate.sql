-- uses: clean_rows
WITH latest AS (
    SELECT *, round(longitude * 1e7)::BIGINT AS x, round(latitude * 1e7)::BIGINT AS y
    FROM clean_rows
    WHERE snapshot_date IS NOT NULL AND price > 0 AND size > 0 AND isfinite(price) AND isfinite(size)
      AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND rooms IS NOT NULL AND property_type IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY property_code
        ORDER BY snapshot_date DESC, price, size, latitude, longitude, rooms, property_type)
), nearest AS (
    SELECT a.property_code, b.property_code AS other, b.price / b.size AS rate,
           row_number() OVER (PARTITION BY a.property_code
                              ORDER BY (a.x - b.x) ** 2 + (a.y - b.y) ** 2, b.property_code) AS place
    FROM latest a JOIN latest b USING (rooms, property_type)
    WHERE a.property_code != b.property_code AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 50000 ** 2
    QUALIFY place <= 5
)
SELECT property_code, price, count(other)::INT AS comparables, arg_min(other, place) AS nearest_code,
       size * avg(rate) AS estimate
FROM latest LEFT JOIN nearest USING (property_code)
GROUP BY property_code, price, size
