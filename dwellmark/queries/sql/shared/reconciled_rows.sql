-- uses: clean_rows, plain_names
SELECT property_code, folder, longitude, latitude, raw_name AS portal_name, place_id,
       replace(official.neighborhood, '"', '') AS official_name,
       replace(neighborhood_reconciled, '"', '') AS reconciled_name
FROM clean_rows
LEFT JOIN plain_names ON raw_name = clean_rows.neighborhood
LEFT JOIN (SELECT ne_n, min(_id) AS place_id FROM rent_neighborhoods GROUP BY ne_n) ON ne_n = plain_name
LEFT JOIN income_neighborhoods official ON official._id = place_id
