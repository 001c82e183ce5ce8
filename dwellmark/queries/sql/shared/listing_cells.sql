-- uses: clean_rows
SELECT snapshot_date, column_name, nullif(nullif(value, 'None'), 'nan') AS value
FROM (SELECT snapshot_date, COLUMNS(* EXCLUDE (snapshot_date))::VARCHAR FROM clean_rows)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
