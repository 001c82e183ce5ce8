-- uses: formatted_listings, formatted_income, distinct_incidents
SELECT property_code, folder, neighborhood, latest.year AS income_year, latest.rfd AS rfd, incidents_12m
FROM (
    SELECT *,
           (SELECT max({'year': i.year - 5, 'rfd': i.rfd}) FROM formatted_income i
            WHERE i.neigh_name = l.neighborhood AND i.rfd IS NOT NULL AND i.year - 5 < l.year) AS latest,
           (SELECT sum(numero_incidents_gub)::BIGINT FROM distinct_incidents
            WHERE nom_barri = l.neighborhood AND mes_any BETWEEN 1 AND 12
              AND l.month - (nk_any * 12 + mes_any) BETWEEN 1 AND 12) AS incidents_12m
    FROM (SELECT *, year * 12 + folder[6:7]::INT AS month FROM formatted_listings) l
)
