-- uses: nearest_units
SELECT property_code, folder, unit_id, nom, if(gap <= 1e-12, 0, gap) AS distance_degrees
FROM listings
LEFT JOIN (FROM nearest_units WHERE tipus_ua = 'SEC_CENS') USING (longitude, latitude)
