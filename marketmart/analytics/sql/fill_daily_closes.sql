-- Each day of each security's span with its latest bar by then.
WITH days AS (
    SELECT symbol,
           CAST(unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)) AS DATE)
               AS day
    FROM bars GROUP BY symbol
)
SELECT d.symbol, day AS full_date, close_price, CAST(day - b.full_date AS INTEGER) AS age_days,
       if(day = b.full_date, volume, 0) AS volume
FROM days d ASOF JOIN bars b ON b.symbol = d.symbol AND day >= b.full_date
