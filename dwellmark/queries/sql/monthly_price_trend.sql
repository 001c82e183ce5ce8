-- uses: formatted_listings
WITH lowest AS (
    SELECT neighborhood, make_date(year, folder[6:7]::INT, 1) AS month_start, property_code,
           min(price / size) AS per_m2
    FROM formatted_listings
    WHERE municipality = 'Barcelona' AND neighborhood IS NOT NULL
      AND price > 0 AND size > 0 AND isfinite(price) AND isfinite(size)
    GROUP BY ALL
), months AS (
    SELECT neighborhood, month_start, count(*) AS listings, median(per_m2) AS middle
    FROM lowest GROUP BY ALL
)
SELECT now.neighborhood, now.month_start, now.listings, now.middle AS median_price_per_m2,
       now.middle / m.middle AS month_ratio, now.middle / y.middle AS year_ratio
FROM months now
LEFT JOIN months m ON m.neighborhood = now.neighborhood AND m.month_start + INTERVAL 1 MONTH = now.month_start
LEFT JOIN months y ON y.neighborhood = now.neighborhood AND y.month_start + INTERVAL 1 YEAR = now.month_start
