-- Returns up to 2025-03-14 with their rank. `steps` is the rounded size in units of 0.0001%.
WITH ends AS (
    SELECT symbol, horizon_days, max(full_date) FILTER (age >= horizon_days) AS start_date,
           arg_max(close_price, full_date) FILTER (age >= horizon_days) AS start_close,
           arg_max(close_price, full_date) AS end_close
    FROM (
        SELECT *, DATE '2025-03-14' - full_date AS age, unnest([7, 30, 90, 365]) AS horizon_days
        FROM bars
    )
    WHERE age >= 0
    GROUP BY ALL
), moves AS (
    SELECT *, CAST((end_close - start_close) * 100 AS BIGINT) AS rise,
           (abs(rise) * 2000000 // CAST(start_close * 100 AS BIGINT) + 1) // 2 AS steps,
           CAST(sign(rise) * steps * 0.0001 AS DECIMAL(18, 4)) AS return_percent
    FROM ends WHERE start_date IS NOT NULL
)
SELECT * EXCLUDE (rise, steps),
       rank() OVER (PARTITION BY horizon_days ORDER BY return_percent DESC) AS market_rank
FROM moves
