-- Each day's ten biggest gainers and losers. `steps` is the rounded size in units of 0.0001%.
SELECT full_date, if(move > 0, 'gainer', 'loser') AS side,
       CAST(row_number() OVER (PARTITION BY full_date, move > 0 ORDER BY steps DESC, symbol)
            AS INTEGER) AS place,
       symbol,
       CAST(sign(cents - previous_cents) * steps * 0.0001 AS DECIMAL(18, 4)) AS return_percent,
       close_price, volume
FROM (
    SELECT *, (abs(cents - previous_cents) * 2000000 // previous_cents + 1) // 2 AS steps
    FROM bar_returns
)
WHERE steps > 0
QUALIFY place <= 10
