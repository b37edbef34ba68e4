-- Bars with their security's previous bar, and the percent move from it.
SELECT *, lag(full_date) OVER history AS previous_date,
       lag(close_price) OVER history AS previous_close, lag(cents) OVER history AS previous_cents,
       100 * (cents - previous_cents) / previous_cents AS move
FROM bars
WINDOW history AS (PARTITION BY security_key ORDER BY full_date)
