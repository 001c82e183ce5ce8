-- uses: csv_records
SELECT * EXCLUDE (line_no, line, reason)
FROM csv_records
WHERE file_id NOT IN (SELECT file_id FROM csv_records WHERE reason != 'count')
