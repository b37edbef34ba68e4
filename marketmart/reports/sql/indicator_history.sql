-- The observations from 90 days before 2025-03-14. `steps` is the rounded change in 0.0001%.
SELECT series_id, full_date, indicator_name, value,
       TRY_CAST(if(base <> 0, steps, 0) * 0.0001 AS DECIMAL(8, 4)) AS change_percent
FROM (
    SELECT *, CAST(CAST(value AS DECIMAL(30, 4)) * 10000 AS HUGEINT) AS now,
           lag(now) OVER (PARTITION BY indicator_key ORDER BY full_date) AS base,
           sign((now - base) * base)
               * ((abs(now - base) * 2000000 // abs(nullif(base, 0)) + 1) // 2) AS steps
    FROM fact_economics
    JOIN calendar USING (date_key) JOIN dim_economic_indicator USING (indicator_key)
)
WHERE full_date >= DATE '2024-12-14'
