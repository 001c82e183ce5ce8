-- uses: reconciled_rows, nearest_neighborhoods
SELECT property_code, folder, if(gap <= 1e-12, nom, coalesce(official_name, nom)) AS neighborhood,
       CASE WHEN gap <= 1e-12 THEN 'polygon' WHEN official_name IS NOT NULL THEN 'lookup'
            WHEN gap IS NOT NULL THEN 'nearest' ELSE 'none' END AS method
FROM reconciled_rows LEFT JOIN nearest_neighborhoods USING (longitude, latitude)
