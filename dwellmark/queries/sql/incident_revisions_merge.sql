-- uses: distinct_incidents, incident_csv_ingest
WITH started AS (
    SELECT codi_incident, codi_barri, nk_any, mes_any, sum(numero_incidents_gub) AS first_count,
           true AS was_there
    FROM distinct_incidents
    GROUP BY ALL
), per_file AS (
    SELECT codi_incident, codi_barri, nk_any, mes_any, file_id, sum(numero_incidents_gub) AS new_count
    FROM (SELECT DISTINCT * FROM incident_csv_ingest)
    GROUP BY ALL
), revised AS (
    SELECT per_file.*
    FROM per_file JOIN incident_files USING (file_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY codi_incident, codi_barri, nk_any, mes_any ORDER BY landed_at DESC, file_id DESC)
)
SELECT codi_incident, codi_barri, nk_any, mes_any,
       if(file_id IS NULL, first_count, new_count)::BIGINT AS numero_incidents_gub, file_id,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN was_there THEN 'updated' ELSE 'inserted' END AS action
FROM started FULL JOIN revised USING (codi_incident, codi_barri, nk_any, mes_any)
WHERE codi_incident NOT IN ('None', 'nan') AND codi_barri IS NOT NULL AND mes_any IS NOT NULL
