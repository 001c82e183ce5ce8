-- uses: listing_cells
WITH cells AS (
    SELECT 'listings' AS table_name, column_name, value FROM listing_cells
    UNION ALL
    SELECT 'incidents', column_name, nullif(nullif(value, 'None'), 'nan')
    FROM (SELECT COLUMNS(*)::VARCHAR FROM incidents)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(value) AS missing_rows,
       missing_rows / n_rows AS missing_share, missing_rows * 5 > n_rows * 4 AS sparse
FROM cells
GROUP BY table_name, column_name
