-- uses: price_feature_table, distinct_incidents, incident_revisions_merge, income_revisions_merge
WITH revised_keys AS (
    SELECT codi_incident, codi_barri, nk_any, mes_any, file_id FROM incident_revisions_merge WHERE action != 'kept'
), revised_lines AS (
    SELECT nom_barri, nk_any, numero_incidents_gub
    FROM distinct_incidents ANTI JOIN revised_keys USING (codi_incident, codi_barri, nk_any, mes_any)
    UNION ALL
    SELECT nom_barri, nk_any, numero_incidents_gub
    FROM (SELECT DISTINCT * FROM incident_csv_ingest)
    SEMI JOIN revised_keys USING (codi_incident, codi_barri, nk_any, mes_any, file_id)
), revised_totals AS (
    SELECT nom_barri AS neighborhood, nk_any AS year, sum(numero_incidents_gub)::BIGINT AS nof_incidents
    FROM revised_lines
    GROUP BY ALL
), earlier AS (
    SELECT neighborhood, year, count(*) AS n, max(nof_incidents) AS incidents_before
    FROM price_feature_table
    GROUP BY ALL
), later AS (
    SELECT neighborhood, l.year, count(*) AS n, nof_incidents, try_cast(pop AS INT) AS pop,
           try_cast(trunc(rfd) AS INT) AS rfd
    FROM formatted_listings l
    JOIN revised_totals USING (neighborhood, year)
    JOIN income_revisions_merge i ON neigh_name = neighborhood AND i.year = l.year
    WHERE l.year IN (2020, 2021) AND municipality = 'Barcelona' AND has_lift IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
)
SELECT neighborhood, year, coalesce(earlier.n, 0) AS rows_before, coalesce(later.n, 0) AS rows_after,
       incidents_before, nof_incidents, pop, rfd
FROM earlier FULL JOIN later USING (neighborhood, year)
