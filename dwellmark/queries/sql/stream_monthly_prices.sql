-- uses: clean_rows
SELECT date_trunc('month', snapshot_date)::DATE AS month_start, property_type,
       count(*) FILTER (WHERE timely) AS n_rows, count(*) FILTER (WHERE NOT timely) AS overdue_rows,
       min(price) FILTER (WHERE timely) AS min_price, max(price) FILTER (WHERE timely) AS max_price,
       sum(price) FILTER (WHERE timely) / sum(size) FILTER (WHERE timely) AS price_per_m2
FROM (SELECT *, landed_at::DATE - snapshot_date <= 14 AS timely FROM clean_rows)
WHERE snapshot_date IS NOT NULL AND price > 0 AND size > 0 AND isfinite(price) AND isfinite(size)
GROUP BY ALL
