-- uses: clean_rows, nearest_neighborhoods
SELECT property_code, folder, year(snapshot_date)::INT AS year, nom AS neighborhood, municipality,
       latitude, longitude, price, size, rooms, bathrooms, num_photos, distance, floor, exterior,
       has_lift, has_plan, has_video, status, property_type, typology, title
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM clean_rows WHERE snapshot_date IS NOT NULL)
LEFT JOIN nearest_neighborhoods USING (longitude, latitude)
