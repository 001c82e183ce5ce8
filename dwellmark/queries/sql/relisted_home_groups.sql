-- Each code spreads along the links for as long as it meets higher codes, so the lowest reaches all.
-- uses: clean_rows
WITH RECURSIVE ties AS (
    SELECT property_code, min(property_code) OVER (PARTITION BY external_reference) AS lowest
    FROM clean_rows
    WHERE external_reference != ''
    UNION
    SELECT property_code, min(property_code) OVER (PARTITION BY latitude, longitude, size, rooms)
    FROM clean_rows
    WHERE latitude + longitude + size + rooms IS NOT NULL AND (latitude != 0 OR longitude != 0)
), links AS (
    SELECT property_code AS here, lowest AS there FROM ties UNION SELECT lowest, property_code FROM ties
), reached AS (
    SELECT property_code, property_code AS origin FROM clean_rows
    UNION
    SELECT there, origin FROM reached JOIN links ON here = property_code WHERE origin < there
)
SELECT property_code, min(origin) AS home_id, count(*) OVER (PARTITION BY min(origin)) AS adverts
FROM reached
GROUP BY property_code
