WITH per_key AS (
    SELECT 'listings' AS table_name, count(*) AS n, count(DISTINCT whole) AS versions
    FROM (SELECT * EXCLUDE (landed_at) FROM listings) whole GROUP BY property_code, folder
    UNION ALL
    SELECT 'incidents', count(*), count(DISTINCT whole)
    FROM incidents whole GROUP BY codi_incident, codi_barri, nk_any, mes_any
    UNION ALL
    SELECT 'listing_documents', count(*), count(DISTINCT whole) FROM listing_documents whole GROUP BY _id
)
SELECT table_name, sum(n)::BIGINT AS n_rows, sum(versions)::BIGINT AS distinct_rows,
       count(*) AS distinct_keys, count_if(versions > 1)::BIGINT AS conflicting_keys,
       max(n) AS max_key_rows
FROM per_key
GROUP BY table_name
