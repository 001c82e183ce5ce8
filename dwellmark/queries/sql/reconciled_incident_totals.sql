-- uses: formatted_incidents, plain_names
WITH places AS (
    SELECT _id AS place_id, replace(neighborhood, '"', '') AS official_name,
           replace(neighborhood_name, '"', '') AS plain_name
    FROM income_neighborhoods
    QUALIFY row_number() OVER (PARTITION BY plain_name ORDER BY _id) = 1
)
SELECT place_id, nk_any AS year, official_name, count(DISTINCT nom_barri) AS spellings,
       sum(numero_incidents_gub)::BIGINT AS nof_incidents,
       coalesce(sum(if(nom_barri != official_name, numero_incidents_gub, 0)), 0)::BIGINT AS recovered
FROM formatted_incidents
LEFT JOIN plain_names ON raw_name = nom_barri
LEFT JOIN places USING (plain_name)
GROUP BY ALL
