-- uses: price_feature_table
WITH counts AS (
    SELECT feature, value, count_if(year = 2020) AS earlier, count_if(year = 2021) AS later
    FROM (SELECT year, COLUMNS(* EXCLUDE (property_code, folder, year))::VARCHAR FROM price_feature_table)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (year))))
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(earlier / sum(earlier) OVER whole - later / sum(later) OVER whole) AS gap,
           abs(sum(earlier) OVER below / sum(earlier) OVER whole
               - sum(later) OVER below / sum(later) OVER whole) AS cumulative_gap
    FROM counts
    WINDOW whole AS (PARTITION BY feature),
           below AS (PARTITION BY feature ORDER BY try_cast(value AS BIGINT))
)
SELECT feature, sum(earlier)::BIGINT AS rows_2020, sum(later)::BIGINT AS rows_2021,
       if(feature IN ('exterior', 'neighborhood', 'property_type', 'status'),
          sum(gap) / 2, max(cumulative_gap)) AS drift
FROM gaps
GROUP BY feature
