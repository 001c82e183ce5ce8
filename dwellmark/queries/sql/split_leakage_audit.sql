-- uses: split_features, relisted_home_groups
SELECT year, count(*) AS test_rows, count(DISTINCT property_code) AS test_listings,
       count(*) FILTER (WHERE leaked) AS leaked_rows,
       count(DISTINCT property_code) FILTER (WHERE leaked) AS leaked_listings,
       leaked_rows / test_rows AS leaked_share
FROM (SELECT *, bool_or(side = 'train') OVER (PARTITION BY home_id) AS leaked
      FROM split_features JOIN relisted_home_groups USING (property_code))
WHERE side = 'test'
GROUP BY year
