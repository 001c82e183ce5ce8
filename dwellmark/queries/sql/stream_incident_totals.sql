-- uses: incident_csv_ingest
SELECT nom_barri, nk_any AS year, count(*) AS n_lines, sum(numero_incidents_gub)::BIGINT AS nof_incidents
FROM (SELECT DISTINCT * EXCLUDE (file_id) FROM incident_csv_ingest)
GROUP BY ALL
