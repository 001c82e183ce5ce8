WITH stacked AS (
    FROM income_neighborhoods UNION ALL BY NAME FROM rent_neighborhoods
    UNION ALL BY NAME FROM income_districts UNION ALL BY NAME FROM rent_districts
)
SELECT _id, count(*) OVER (PARTITION BY _id) AS source_rows,
       neighborhood, neighborhood_name, neighborhood_reconciled, ne, ne_n, ne_re
FROM (SELECT DISTINCT nullif(nullif(COLUMNS(*)::VARCHAR, 'None'), 'nan') FROM stacked)
QUALIFY 1 = row_number() OVER (
    PARTITION BY _id
    ORDER BY neighborhood DESC, neighborhood_name DESC, neighborhood_reconciled DESC,
             ne DESC, ne_n DESC, ne_re DESC)
