-- The closes beyond all those of the 365 days before.
SELECT symbol, full_date, if(close_price > high.close, 'high', 'low') AS kind, close_price,
       if(kind = 'high', high.close, -low.close) AS old_extreme,
       if(kind = 'high', high.day, low.day) AS old_extreme_date, lookback_bars
FROM (
    SELECT *, max({'close': close_price, 'day': full_date}) OVER lookback AS high,
           max({'close': -close_price, 'day': full_date}) OVER lookback AS low,
           count(*) OVER lookback AS lookback_bars
    FROM bars
    WINDOW lookback AS (
        PARTITION BY symbol ORDER BY full_date
        RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
WHERE close_price > high.close OR close_price < -low.close
