-- uses: daily_prices
WITH grid AS (
    SELECT snapshot_date, property_code, price, daily_prices.property_code IS NOT NULL AS present
    FROM (SELECT DISTINCT snapshot_date FROM daily_prices)
    JOIN (SELECT DISTINCT property_code FROM daily_prices) ON true
    LEFT JOIN daily_prices USING (snapshot_date, property_code)
), steps AS (
    SELECT *, lag(present, 1, false) OVER listing AS was_present, lag(price) OVER listing AS old_price,
           sum(present::INT) OVER listing AS times_seen
    FROM grid
    WINDOW listing AS (PARTITION BY property_code ORDER BY snapshot_date)
)
SELECT snapshot_date, count(*) FILTER (WHERE present) AS active,
       count(*) FILTER (WHERE present AND times_seen = 1) AS added,
       count(*) FILTER (WHERE present AND times_seen > 1 AND NOT was_present) AS returned,
       count(*) FILTER (WHERE was_present AND NOT present) AS removed,
       count(*) FILTER (WHERE price < old_price) AS cheaper,
       count(*) FILTER (WHERE price > old_price) AS dearer
FROM steps
GROUP BY snapshot_date
