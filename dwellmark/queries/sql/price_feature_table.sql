-- uses: formatted_listings, formatted_income, area_incidents
WITH kept AS (
    SELECT *, try_cast(regexp_extract(floor, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INT) AS known_floor
    FROM formatted_listings
    WHERE year IN (2020, 2021) AND municipality = 'Barcelona'
)
SELECT property_code, folder, try_cast(trunc(price) AS INT) AS price,
       try_cast(bathrooms AS INT) AS bathrooms,
       try_cast(regexp_extract(distance, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INT) AS distance,
       coalesce(known_floor, (SELECT trunc(avg(known_floor))::INT FROM kept)) AS floor,
       CASE has_lift WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS has_lift,
       has_plan::INT AS has_plan, has_video::INT AS has_video,
       try_cast(num_photos AS INT) AS num_photos, try_cast(rooms AS INT) AS rooms,
       try_cast(trunc(size) AS INT) AS size, kept.year, nof_incidents, try_cast(pop AS INT) AS pop,
       try_cast(trunc(rfd) AS INT) AS rfd, exterior::INT AS exterior, neighborhood, property_type,
       CASE status WHEN 'newdevelopment' THEN 1 WHEN 'renew' THEN 2 WHEN 'good' THEN 3 END AS status
FROM kept
JOIN area_incidents USING (neighborhood, year)
JOIN formatted_income ON neigh_name = neighborhood AND formatted_income.year = kept.year
WHERE has_lift IS NOT NULL AND status IS NOT NULL
