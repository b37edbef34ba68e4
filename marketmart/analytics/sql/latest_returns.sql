-- Each security's newest bar, if it has a return.
SELECT * FROM bar_returns QUALIFY full_date = max(full_date) OVER (PARTITION BY security_key)
