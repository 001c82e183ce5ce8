-- uses: split_features
SELECT feature, value, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1)::INT AS value_index
FROM (SELECT COLUMNS(['exterior', 'neighborhood', 'property_type', 'status'])::VARCHAR
      FROM split_features WHERE side = 'train')
UNPIVOT (value FOR feature IN (COLUMNS(*)))
GROUP BY feature, value
