-- uses: listing_cells
SELECT *, CASE (missing_rows = n_rows)::INT
               - lag((missing_rows = n_rows)::INT) OVER (PARTITION BY column_name ORDER BY snapshot_date)
              WHEN 1 THEN 'vanished' WHEN -1 THEN 'appeared' END AS change
FROM (SELECT snapshot_date, column_name, count(*) AS n_rows, count(*) - count(value) AS missing_rows
      FROM listing_cells
      WHERE snapshot_date IS NOT NULL AND column_name NOT IN ('property_code', 'folder', 'landed_at')
      GROUP BY ALL)
