SELECT file_id, records
FROM (SELECT file_id, document, json_extract(document, '$[*]') AS records
      FROM (SELECT *, try_cast(body AS JSON) AS document FROM income_files)
      WHERE ends_with(file_name, '.json'))
WHERE json_type(document) = 'ARRAY'
  AND len([r FOR r IN records IF json_type(r, '$."neigh_name "') = 'VARCHAR']) = len(records)
