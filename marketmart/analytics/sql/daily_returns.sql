-- Every bar's simple and logarithmic return.
SELECT symbol, full_date, close_price, previous_close,
       CAST(full_date - previous_date AS INTEGER) AS gap_days, move AS return_percent,
       ln(cents / previous_cents) AS log_return
FROM bar_moves
