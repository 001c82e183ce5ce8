-- uses: formatted_incidents
SELECT nom_barri AS neighborhood, nk_any AS year, sum(numero_incidents_gub)::BIGINT AS nof_incidents
FROM formatted_incidents
GROUP BY ALL
