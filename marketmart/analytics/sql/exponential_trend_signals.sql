-- The recursive averages, bar after bar, measured from the first close to keep their digits.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, full_date, first(close_price) OVER history AS start,
           CAST(close_price - start AS DOUBLE) AS close,
           (cents - previous_cents) / 100 AS step,
           row_number() OVER history AS number
    FROM bar_moves
    WINDOW history AS (PARTITION BY symbol ORDER BY full_date)
), smoothed(symbol, full_date, number, ema_12, ema_26, signal_line, gain, loss) AS (
    SELECT symbol, full_date, number, close, close, CAST(0 AS DOUBLE), step, step
    FROM numbered WHERE number = 1
    UNION ALL
    SELECT n.symbol, n.full_date, n.number, ema_12 + (close - ema_12) * 2 / 13 AS fast,
           ema_26 + (close - ema_26) * 2 / 27 AS slow, 0.2 * (fast - slow) + 0.8 * signal_line,
           coalesce((greatest(step, 0) + 13 * gain) / 14, greatest(step, 0)),
           coalesce((greatest(-step, 0) + 13 * loss) / 14, greatest(-step, 0))
    FROM smoothed s JOIN numbered n ON n.symbol = s.symbol AND n.number = s.number + 1
)
SELECT symbol, full_date, start + ema_12 AS ema_12, start + ema_26 AS ema_26, signal_line,
       100 * gain / nullif(gain + loss, 0) AS rsi
FROM smoothed JOIN numbered USING (symbol, full_date)
