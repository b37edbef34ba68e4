-- Two passes over the observations at zero. `steps` is the rounded change in units of 0.0001%.
WITH first_pass AS (
    SELECT id, indicator_key, date_key, now,
           if(change_percent = 0 AND base <> 0, TRY_CAST(steps * 0.0001 AS DECIMAL(8, 4)),
              change_percent) AS after_first
    FROM (
        SELECT *, CAST(CAST(value AS DECIMAL(30, 4)) * 10000 AS HUGEINT) AS now,
               lag(now) OVER (PARTITION BY indicator_key, change_percent ORDER BY date_key) AS base,
               sign((now - base) * base)
                   * ((abs(now - base) * 2000000 // abs(nullif(base, 0)) + 1) // 2) AS steps
        FROM fact_economics
    )
)
SELECT id, indicator_key, date_key, after_first,
       if(after_first = 0 AND base <> 0, TRY_CAST(steps * 0.0001 AS DECIMAL(8, 4)), after_first)
           AS after_second
FROM (
    SELECT *, lag(now) OVER (PARTITION BY indicator_key, after_first ORDER BY date_key) AS base,
           sign((now - base) * base)
               * ((abs(now - base) * 2000000 // abs(nullif(base, 0)) + 1) // 2) AS steps
    FROM first_pass
)
