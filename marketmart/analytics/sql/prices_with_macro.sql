-- Each bar with the latest-dated lending rate that was known on its day.
SELECT symbol, b.full_date, close_price, max(o.full_date) AS macro_date,
       arg_max(o.value, o.full_date) AS macro_value
FROM bars b
LEFT JOIN (SELECT * FROM observations WHERE series_id = 'BASERATE') o
       ON greatest(o.full_date, CAST(o.created_at AS DATE)) <= b.full_date
GROUP BY ALL
