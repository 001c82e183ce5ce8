-- uses: dated_rows
SELECT snapshot_date, count(DISTINCT folder) AS folders, count(*) AS n_rows,
       count(DISTINCT property_code) FILTER (WHERE deliveries > 1) AS redelivered,
       sum((delay > 0)::INT)::BIGINT AS late_rows, max(delay)::INT AS max_delay_days,
       (snapshot_date - lag(snapshot_date) OVER (ORDER BY snapshot_date))::INT AS days_since_previous
FROM (SELECT *, landed_at::DATE - snapshot_date AS delay,
             count(DISTINCT landed_at) OVER (PARTITION BY snapshot_date, property_code) AS deliveries
      FROM dated_rows)
GROUP BY snapshot_date
