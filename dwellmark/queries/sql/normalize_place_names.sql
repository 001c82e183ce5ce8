-- uses: listing_cells, plain_names
SELECT column_name AS source, raw_name, plain_name, count(*) AS n_rows,
       count(*) OVER (PARTITION BY column_name, plain_name) AS spellings
FROM listing_cells JOIN plain_names ON value = raw_name
WHERE column_name IN ('address', 'municipality')
GROUP BY column_name, raw_name, plain_name
