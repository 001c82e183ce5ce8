SELECT neigh_name, year, pop, rfd
FROM (
    SELECT DISTINCT nullif(nullif(COLUMNS(['neigh_name', 'district_name']), 'None'), 'nan'),
           district_id, e.year + 5 AS year, e.pop AS pop, if(isnan(e.rfd), NULL, e.rfd) AS rfd
    FROM (SELECT *, unnest(info) AS e FROM income)
)
