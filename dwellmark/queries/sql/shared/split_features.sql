-- uses: price_feature_table
SELECT * EXCLUDE (bucket), CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS side,
       CASE WHEN bucket < 70 THEN (bucket % 5)::INT END AS fold
FROM (SELECT *, ('0x' || md5('42:' || property_code)[:8])::BIGINT % 100 AS bucket
      FROM price_feature_table
      WHERE COLUMNS(*) IS NOT NULL)
