-- Each security's deepest fall. `steps` is the rounded fall in units of 0.0001%.
WITH falls AS (
    SELECT symbol, full_date, max(cents) OVER (PARTITION BY symbol ORDER BY full_date) AS peak,
           ((peak - cents) * 2000000 // peak + 1) // 2 AS steps
    FROM bars
), troughs AS (
    SELECT symbol, peak, steps, if(steps > 0, full_date, NULL) AS trough_date FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY steps DESC, full_date) = 1
)
SELECT symbol, CAST(steps * 0.0001 AS DECIMAL(7, 4)) AS max_drawdown,
       max(full_date) FILTER (full_date < trough_date AND cents = peak) AS peak_date, trough_date,
       min(full_date) FILTER (full_date > trough_date AND cents >= peak) AS recovery_date
FROM troughs JOIN bars USING (symbol)
GROUP BY ALL
