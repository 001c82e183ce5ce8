-- uses: sound_income_files
SELECT file_id, r ->> '$."neigh_name "' AS neigh_name,
       try_cast(regexp_extract(r -> 'district_id', '^-?\d+$') AS BIGINT) AS district_id,
       CASE json_type(r, 'district_name') WHEN 'VARCHAR' THEN r ->> 'district_name' END AS district_name,
       try_cast(regexp_extract(e -> 'year', '^-?\d+$') AS BIGINT) + 5 AS year,
       try_cast(regexp_extract(e -> 'pop', '^-?\d+$') AS BIGINT) AS pop,
       try_cast((e -> 'RFD')::VARCHAR AS DOUBLE) AS rfd
FROM (SELECT *, unnest(json_extract(r, '$.info[*]')) AS e
      FROM (SELECT file_id, unnest(records) AS r FROM sound_income_files))
