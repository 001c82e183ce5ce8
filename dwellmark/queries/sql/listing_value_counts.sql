-- uses: listing_cells
SELECT column_name, value, count(*) AS n_rows,
       row_number() OVER (
           PARTITION BY column_name
           ORDER BY if(column_name IN ('distance', 'num_photos'), -count(*), count(*)), value) AS position
FROM listing_cells
WHERE column_name IN ('municipality', 'property_type', 'top_new_development', 'distance', 'num_photos')
GROUP BY column_name, value
