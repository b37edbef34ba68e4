-- The deviation and extremes of each run of 20 returns.
SELECT symbol, full_date, stddev_samp(move) OVER run * sqrt(252) AS volatility,
       min(move) OVER run AS worst_return, max(move) OVER run AS best_return
FROM bar_returns
WINDOW run AS (PARTITION BY symbol ORDER BY full_date ROWS 19 PRECEDING)
QUALIFY count(*) OVER run = 20
