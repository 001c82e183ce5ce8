SELECT DISTINCT *
FROM (
    SELECT nullif(nullif(COLUMNS([
               'codi_incident', 'descripcio_incident', 'nom_districte', 'nom_barri', 'nom_mes'
           ]), 'None'), 'nan'),
           codi_districte, codi_barri, mes_any, numero_incidents_gub,
           try_cast(regexp_extract(nk_any, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INT) AS nk_any
    FROM incidents
)
WHERE nk_any IS NOT NULL
