-- uses: plain_names, nearest_neighborhoods
SELECT *, listings / sum(listings) OVER (PARTITION BY portal_name) AS share,
       row_number() OVER (PARTITION BY portal_name ORDER BY listings DESC, unit_id) = 1 AS main
FROM (SELECT plain_name AS portal_name, unit_id, nom AS official_name,
             count(DISTINCT property_code) AS listings
      FROM listings
      JOIN plain_names ON raw_name = neighborhood
      JOIN nearest_neighborhoods USING (longitude, latitude)
      GROUP BY ALL)
