-- uses: price_feature_table
WITH placed AS (
    SELECT *, (SELECT min(d._id)
               FROM income_districts d JOIN income_neighborhoods n ON list_contains(d.neighborhood_id, n._id)
               WHERE replace(n.neighborhood, '"', '') = f.neighborhood) AS district
    FROM price_feature_table f
    WHERE price > 0 AND size > 0
)
SELECT level, year, if(level = 'city', NULL, district) AS district_id,
       if(level = 'neighborhood', neighborhood, NULL) AS neighborhood, count(*) AS n_rows,
       count(DISTINCT property_code) AS listings, avg(price) AS mean_price,
       sum(price) / sum(size) AS price_per_m2
FROM placed, (SELECT unnest(['neighborhood', 'district', 'city']) AS level)
GROUP BY 1, 2, 3, 4
