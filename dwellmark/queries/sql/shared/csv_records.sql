-- uses: csv_lines
WITH picked AS (
    SELECT *, [nullif(fields[least(list_position(header, names[1]), list_position(header, names[2]))], '')
               FOR names IN [
                   ['Codi Incident', 'Codi_Incident'], ['Descripció Incident', 'Descripcio_Incident'],
                   ['Codi districte', 'Codi_districte'], ['Nom districte', 'Nom_districte'],
                   ['Codi barri', 'Codi_barri'], ['Nom barri', 'Nom_barri'], ['NK Any', 'NK_Any'],
                   ['Mes de any', 'Mes_any'], ['Nom mes', 'Nom_mes'],
                   ['Número d''incidents GUB', 'Numero_incidents_GUB']]] AS texts,
           [try_cast(regexp_extract(text, '^ *([+-]?\d+) *$', 1) AS BIGINT) FOR text IN texts] AS numbers
    FROM csv_lines
    WHERE has_year AND NOT is_header
)
SELECT file_id, line_no, line, texts[1] AS codi_incident, texts[2] AS descripcio_incident,
       numbers[3] AS codi_districte, texts[4] AS nom_districte, numbers[5] AS codi_barri,
       texts[6] AS nom_barri, try_cast(numbers[7] AS INT) AS nk_any,
       try_cast(numbers[8] AS INT) AS mes_any, texts[9] AS nom_mes, numbers[10] AS numero_incidents_gub,
       CASE WHEN len(fields) != len(header) THEN 'field_count'
            WHEN nk_any IS NULL THEN 'year'
            WHEN numbers[10] IS NULL AND texts[10] IS NOT NULL THEN 'count' END AS reason
FROM picked
