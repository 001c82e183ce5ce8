-- uses: daily_prices
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY property_code ORDER BY snapshot_date)
              - row_number() OVER (PARTITION BY property_code, price ORDER BY snapshot_date) AS run
    FROM daily_prices
    WHERE price IS NOT NULL
)
SELECT property_code, valid_from, lead(valid_from) OVER listing AS valid_to, price,
       lag(price) OVER listing AS previous_price, sightings
FROM (SELECT property_code, price, run, min(snapshot_date) AS valid_from, count(*) AS sightings
      FROM numbered GROUP BY ALL)
WINDOW listing AS (PARTITION BY property_code ORDER BY valid_from)
