-- uses: readable_documents
WITH texts AS (
    SELECT _id, document, [CASE WHEN text NOT IN ('None', 'nan', 'NaN') THEN text END
           FOR text IN json_extract_string(document, [
               'propertyCode', 'name', 'year', 'neighborhood', 'municipality', 'price', 'size',
               'rooms', 'floor', 'distance', 'hasLift', 'status', 'propertyType'])] AS t
    FROM readable_documents
)
SELECT _id, try_cast(regexp_extract(t[1], '^-?\d+$') AS BIGINT) AS property_code, t[2] AS folder,
       try_cast(regexp_extract(t[3], '^-?\d+$') AS INT) AS year, t[4] AS neighborhood,
       t[5] AS municipality, try_cast(regexp_extract(t[6], '^-?\d[\d.eE+-]*$') AS DOUBLE) AS price,
       try_cast(regexp_extract(t[7], '^-?\d[\d.eE+-]*$') AS DOUBLE) AS size,
       try_cast(regexp_extract(t[8], '^-?\d+$') AS BIGINT) AS rooms, t[9] AS floor, t[10] AS distance,
       CASE (document -> 'exterior')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS exterior,
       t[11] AS has_lift, t[12] AS status, t[13] AS property_type
FROM texts
