-- Each security's two newest closes.
SELECT symbol, full_date AS latest_date, close_price, previous_date, previous_close
FROM bar_moves
QUALIFY full_date = max(full_date) OVER (PARTITION BY security_key)
