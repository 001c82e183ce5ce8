-- uses: clean_rows
SELECT property_code, min(snapshot_date) OVER (PARTITION BY property_code) AS first_seen,
       snapshot_date AS last_seen, price, status
FROM clean_rows
WHERE snapshot_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY property_code ORDER BY snapshot_date DESC, landed_at DESC, price, status)
