WITH by_income AS (
    SELECT DISTINCT _id AS district_id, unnest(neighborhood_id) AS place_id, district FROM income_districts
), by_rent AS (
    SELECT DISTINCT _id AS district_id, unnest(ne_id) AS place_id, di FROM rent_districts
)
SELECT 'income' AS source, district_id, place_id, district, neighborhood,
       by_rent.place_id IS NOT NULL AS in_both
FROM by_income
LEFT JOIN by_rent USING (district_id, place_id)
LEFT JOIN income_neighborhoods ON _id = place_id
WHERE place_id IS NOT NULL
UNION ALL
SELECT 'rent', district_id, place_id, di, ne, by_income.place_id IS NOT NULL
FROM by_rent
LEFT JOIN by_income USING (district_id, place_id)
LEFT JOIN rent_neighborhoods ON _id = place_id
WHERE place_id IS NOT NULL
