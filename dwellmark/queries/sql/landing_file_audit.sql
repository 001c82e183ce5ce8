-- uses: incident_csv_ingest, incident_csv_quarantine, income_json_ingest
SELECT 'incidents' AS source, file_id, file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
            WHEN file_id IN (SELECT file_id FROM incident_csv_quarantine WHERE reason != 'count')
                THEN 'skipped'
            ELSE 'loaded' END AS outcome,
       coalesce(n, 0) AS n_rows,
       CASE WHEN file_id NOT IN (SELECT file_id FROM incident_csv_quarantine WHERE reason != 'count')
            THEN style END AS header_style
FROM incident_files
LEFT JOIN (SELECT file_id, count(*) AS n FROM incident_csv_ingest GROUP BY ALL) USING (file_id)
LEFT JOIN (SELECT file_id, if(list_contains(header, 'NK Any'), 'older', 'newer') AS style
           FROM csv_lines WHERE is_header) USING (file_id)
UNION ALL
SELECT 'income', file_id, file_name,
       CASE WHEN NOT ends_with(file_name, '.json') THEN 'ignored'
            WHEN file_id IN (SELECT file_id FROM sound_income_files) THEN 'loaded'
            ELSE 'skipped' END,
       coalesce(n, 0), NULL
FROM income_files
LEFT JOIN (SELECT file_id, count(*) AS n FROM income_json_ingest GROUP BY ALL) USING (file_id)
