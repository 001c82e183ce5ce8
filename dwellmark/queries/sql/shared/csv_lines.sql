WITH lines AS (
    SELECT file_id, generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line
    FROM (SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS texts
          FROM incident_files WHERE ends_with(file_name, '.csv'))
), split AS (
    SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
    WHERE line != ''
)
SELECT *, first(fields) OVER file AS header, row_number() OVER file = 1 AS is_header,
       list_has_any(header, ['NK Any', 'NK_Any']) AS has_year
FROM split
WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
