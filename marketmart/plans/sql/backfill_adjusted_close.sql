SELECT id, symbol, full_date, close_price,
       TRY_CAST(round(TRY_CAST(close_price * factor AS DECIMAL(38, 6)), 2) AS DECIMAL(10, 2))
           AS adjusted_close,
       factor
FROM adjusted_bars
