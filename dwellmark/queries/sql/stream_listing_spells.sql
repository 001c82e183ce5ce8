-- uses: daily_prices
WITH starts AS (
    SELECT property_code, snapshot_date AS first_seen
    FROM daily_prices
    QUALIFY coalesce(
        snapshot_date - lag(snapshot_date) OVER (PARTITION BY property_code ORDER BY snapshot_date) > 21,
        true)
)
SELECT starts.property_code, first_seen, max(snapshot_date) AS last_seen, count(*) AS sightings,
       min(price) AS min_price
FROM daily_prices
ASOF JOIN starts ON starts.property_code = daily_prices.property_code AND snapshot_date >= first_seen
GROUP BY ALL
