-- uses: formatted_listings
WITH rates AS (
    SELECT property_code, folder, neighborhood, year, price / size AS price_per_m2
    FROM formatted_listings
    WHERE neighborhood IS NOT NULL AND price > 0 AND size > 0 AND isfinite(price) AND isfinite(size)
)
SELECT rates.*, q1, q3, if(price_per_m2 < q1, 'low', 'high') AS direction
FROM rates
JOIN (SELECT neighborhood, year, list_sort(list(price_per_m2))[ceil(count(*) / 4)::INT] AS q1,
             list_sort(list(price_per_m2))[ceil(3 * count(*) / 4)::INT] AS q3
      FROM rates GROUP BY ALL) USING (neighborhood, year)
WHERE price_per_m2 < q1 - 1.5 * (q3 - q1) OR price_per_m2 > q3 + 1.5 * (q3 - q1)
