-- Each symbol's two newest staged days, as last fetched.
SELECT symbol, full_date AS latest_date, close_price, volume,
       lag(full_date) OVER history AS previous_date,
       lag(close_price) OVER history AS previous_close,
       CAST((close_price - previous_close) * 100 AS DOUBLE) / previous_close AS price_change
FROM last_fetched_prices
WINDOW history AS (PARTITION BY symbol ORDER BY full_date)
QUALIFY lead(full_date) OVER history IS NULL
