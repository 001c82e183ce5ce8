-- uses: daily_prices
SELECT property_code, last_seen, last_price AS price, peak_date, peak_price, peak_price - last_price AS cut
FROM (SELECT property_code, max(snapshot_date) AS last_seen, arg_max(price, snapshot_date) AS last_price,
             first(snapshot_date ORDER BY price DESC, snapshot_date) AS peak_date, max(price) AS peak_price
      FROM daily_prices WHERE price IS NOT NULL GROUP BY ALL)
WHERE last_price < peak_price
