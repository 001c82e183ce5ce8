-- uses: clean_rows, formatted_income, formatted_incidents, formatted_lookups
WITH stacked AS (
    FROM income_neighborhoods UNION ALL BY NAME FROM rent_neighborhoods
    UNION ALL BY NAME FROM income_districts UNION ALL BY NAME FROM rent_districts
), distinct_listings AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM clean_rows WHERE snapshot_date IS NOT NULL
), sparse_in_listings AS (
    UNPIVOT (SELECT 5 * count(COLUMNS([
                 'district', 'address', 'sub_typology', 'subtitle', 'top_new_development',
                 'new_development_finished', 'parking_price', 'external_reference', 'description'
             ])) < count(*) FROM distinct_listings) ON COLUMNS(*)
), sparse_in_lookups AS (
    UNPIVOT (SELECT 5 * count(COLUMNS('^di|._id$')) < count(*)
             FROM (SELECT DISTINCT nullif(nullif(COLUMNS(*)::VARCHAR, 'None'), 'nan') FROM stacked))
    ON COLUMNS(*)
)
SELECT 'listings' AS table_name, (SELECT count(*) FROM listings) AS rows_read,
       (SELECT count(*) FROM distinct_listings) AS rows_written,
       coalesce(string_agg(name, ',' ORDER BY name), '') AS dropped_columns
FROM sparse_in_listings WHERE value
UNION ALL SELECT 'income', (SELECT count(*) FROM income), count(*), '' FROM formatted_income
UNION ALL SELECT 'incidents', (SELECT count(*) FROM incidents), count(*), '' FROM formatted_incidents
UNION ALL
SELECT 'lookups', (SELECT count(*) FROM stacked), (SELECT count(*) FROM formatted_lookups),
       coalesce(string_agg(name, ',' ORDER BY name), '')
FROM sparse_in_lookups WHERE value
