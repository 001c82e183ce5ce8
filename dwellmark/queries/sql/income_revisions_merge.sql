-- uses: formatted_income, income_json_ingest
SELECT neigh_name, year, pop, rfd, file_id,
       count(DISTINCT (pop, rfd)) OVER (PARTITION BY neigh_name, year) AS versions
FROM (FROM formatted_income UNION ALL BY NAME FROM income_json_ingest)
LEFT JOIN income_files USING (file_id)
WHERE neigh_name NOT IN ('None', 'nan') AND year IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY neigh_name, year ORDER BY landed_at DESC, file_id DESC, rfd DESC, pop DESC)
