-- uses: formatted_listings, area_incidents, area_income
WITH lowest AS (
    SELECT neighborhood, year, property_code, min(price) AS total, min(price / size) AS per_m2
    FROM formatted_listings
    WHERE municipality = 'Barcelona' AND neighborhood IS NOT NULL
      AND price > 0 AND size > 0 AND isfinite(price) AND isfinite(size)
    GROUP BY ALL
)
SELECT prices.*, pop, rfd, nof_incidents,
       CASE WHEN pop > 0 THEN 1000 * nof_incidents / pop END AS incidents_per_1000,
       CASE WHEN rfd > 0 THEN median_price_per_m2 / rfd END AS price_to_income
FROM (SELECT neighborhood, year, count(*) AS listings, median(total) AS median_price,
             median(per_m2) AS median_price_per_m2
      FROM lowest GROUP BY ALL) prices
LEFT JOIN area_income USING (neighborhood, year)
LEFT JOIN area_incidents USING (neighborhood, year)
