-- uses: formatted_listings, area_incidents, area_income
SELECT neighborhood, year::INT AS year, outcome, count(*) AS n_rows,
       count(DISTINCT property_code) AS listings,
       sum(if(outcome = 'kept', income_rows, 0))::BIGINT AS feature_rows
FROM (
    SELECT *, CASE WHEN year NOT IN (2020, 2021) THEN 'other_year'
                   WHEN municipality IS DISTINCT FROM 'Barcelona' THEN 'other_municipality'
                   WHEN has_lift IS NULL OR status IS NULL THEN 'no_lift_or_status'
                   WHEN neighborhood IS NULL THEN 'no_neighborhood'
                   WHEN area_incidents.year IS NULL THEN 'no_incidents'
                   WHEN area_income.year IS NULL THEN 'no_income'
                   ELSE 'kept' END AS outcome
    FROM formatted_listings
    LEFT JOIN area_incidents USING (neighborhood, year)
    LEFT JOIN area_income USING (neighborhood, year)
)
GROUP BY ALL
