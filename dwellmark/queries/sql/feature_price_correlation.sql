-- uses: price_feature_table
WITH cells AS (
    SELECT id, feature, value
    FROM (SELECT row_number() OVER () AS id, COLUMNS(* EXCLUDE (
              property_code, folder, exterior, neighborhood, property_type, status))::DOUBLE
          FROM price_feature_table)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n_rows,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b ON a.id = b.id AND a.feature < b.feature
GROUP BY ALL
