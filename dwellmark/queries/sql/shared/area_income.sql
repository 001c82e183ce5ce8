-- uses: formatted_income
SELECT neigh_name AS neighborhood, year, max(pop) AS pop, max(rfd) AS rfd, count(*) AS income_rows
FROM formatted_income
GROUP BY ALL
