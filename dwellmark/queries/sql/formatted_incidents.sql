-- uses: distinct_incidents
SELECT codi_incident, descripcio_incident, nom_barri, nk_any,
       sum(numero_incidents_gub)::BIGINT AS numero_incidents_gub
FROM distinct_incidents
GROUP BY ALL
