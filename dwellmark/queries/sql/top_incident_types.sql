-- uses: formatted_incidents
WITH kinds AS (
    SELECT nom_barri, nk_any AS year, trim(descripcio_incident, ' ') AS description,
           sum(numero_incidents_gub)::BIGINT AS calls
    FROM formatted_incidents
    WHERE nom_barri IS NOT NULL AND descripcio_incident IS NOT NULL AND numero_incidents_gub IS NOT NULL
    GROUP BY ALL
)
SELECT nom_barri, year,
       (row_number() OVER (PARTITION BY nom_barri, year ORDER BY calls DESC, description))::INT AS position,
       description, calls, calls / nullif(sum(calls) OVER (PARTITION BY nom_barri, year), 0) AS share,
       previous_calls
FROM kinds
LEFT JOIN (SELECT nom_barri, year + 1 AS year, description, calls AS previous_calls FROM kinds)
    USING (nom_barri, year, description)
QUALIFY position <= 5
