-- uses: split_features
WITH areas AS (
    SELECT neighborhood, avg(price) AS area_mean,
           CASE WHEN sum(size) > 0 THEN sum(price) / sum(size) END AS rate
    FROM split_features WHERE side = 'train' GROUP BY ALL
), predictions AS (
    SELECT price, unnest([1, 2, 3]) AS place,
           unnest(['overall_mean', 'neighborhood_mean', 'neighborhood_rate']) AS model,
           unnest([overall, coalesce(area_mean, overall), coalesce(size * rate, overall)]) AS prediction
    FROM split_features LEFT JOIN areas USING (neighborhood),
         (SELECT avg(price) AS overall FROM split_features WHERE side = 'train')
    WHERE side = 'test'
)
SELECT model, count(*) AS test_rows, sqrt(avg((prediction - price) ** 2)) AS rmse,
       avg(abs(prediction - price)) AS mae, row_number() OVER (ORDER BY rmse, place) = 1 AS selected
FROM predictions
GROUP BY model, place
