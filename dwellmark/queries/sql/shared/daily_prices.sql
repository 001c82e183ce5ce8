-- uses: dated_rows
SELECT property_code, snapshot_date, min(price) FILTER (WHERE price > 0 AND isfinite(price)) AS price
FROM dated_rows
WHERE snapshot_date IS NOT NULL
GROUP BY ALL
