-- uses: dated_rows
SELECT year(snapshot_date)::INT AS year,
       CASE WHEN year(snapshot_date) = 2020 THEN 2 WHEN landed_at < '2021-01-01' THEN 1 ELSE 3 END
           AS load_no,
       count(*) AS n_rows, count(DISTINCT property_code) AS listings, count(DISTINCT folder) AS folders
FROM dated_rows
WHERE year(snapshot_date) >= 2020 OR (snapshot_date IS NOT NULL AND landed_at < '2021-01-01')
GROUP BY ALL
