-- uses: price_feature_table
SELECT (row_number() OVER (
           ORDER BY property_code, folder, price, size, floor, neighborhood, nof_incidents, pop, rfd
       ))::INT AS position,
       property_code, folder, price, size, floor, neighborhood, nof_incidents, pop, rfd
FROM price_feature_table
QUALIFY position <= 20
