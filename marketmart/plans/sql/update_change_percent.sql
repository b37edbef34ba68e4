-- Every observation's change. `steps` is the rounded change in units of 0.0001%.
SELECT id, indicator_key, date_key, value,
       TRY_CAST(if(base <> 0, steps, 0) * 0.0001 AS DECIMAL(8, 4)) AS change_percent
FROM (
    SELECT *, CAST(CAST(value AS DECIMAL(30, 4)) * 10000 AS HUGEINT) AS now,
           lag(now) OVER (PARTITION BY indicator_key ORDER BY date_key) AS base,
           sign((now - base) * base)
               * ((abs(now - base) * 2000000 // abs(nullif(base, 0)) + 1) // 2) AS steps
    FROM fact_economics
)
