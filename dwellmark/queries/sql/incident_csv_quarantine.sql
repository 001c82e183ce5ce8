-- uses: csv_records
SELECT file_id, line_no, reason, line FROM csv_records WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 0, 'header', NULL
FROM incident_files
WHERE ends_with(file_name, '.csv') AND file_id NOT IN (SELECT file_id FROM csv_lines WHERE has_year)
