-- The first value of each series and day. `steps` is the rounded change in units of 0.0001%.
SELECT series_id, full_date, value,
       TRY_CAST(if(base <> 0, steps, 0) * 0.0001 AS DECIMAL(8, 4)) AS change_percent
FROM (
    SELECT *, CAST(CAST(value AS DECIMAL(30, 4)) * 10000 AS HUGEINT) AS now,
           lag(now) OVER (PARTITION BY series_id ORDER BY full_date) AS base,
           sign((now - base) * base)
               * ((abs(now - base) * 2000000 // abs(nullif(base, 0)) + 1) // 2) AS steps
    FROM (
        SELECT series_id, full_date, first(value ORDER BY batch_id, value) AS value
        FROM loadable_observations GROUP BY ALL
    )
)
