-- uses: clean_rows
WITH lives AS (
    SELECT min(property_type) AS property_type, (max(snapshot_date) - min(snapshot_date))::INT AS days,
           max(snapshot_date) < (SELECT max(snapshot_date) FROM clean_rows) AS has_ended
    FROM clean_rows
    WHERE snapshot_date IS NOT NULL
    GROUP BY property_code
), steps AS (
    SELECT step.property_type, step.days, count(*) AS at_risk,
           count(*) FILTER (WHERE has_ended AND lives.days = step.days) AS ended
    FROM (SELECT DISTINCT property_type, days FROM lives) step
    JOIN lives ON lives.property_type IS NOT DISTINCT FROM step.property_type AND lives.days >= step.days
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY property_type ORDER BY days) AS still_listed
FROM steps
