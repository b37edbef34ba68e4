-- Each security's latest close against its last one before the market's latest date.
SELECT *, CAST((current_price - previous_price) * 100 AS DOUBLE) / previous_price AS price_change
FROM (
    SELECT symbol, max(full_date) AS latest_date, arg_max(close_price, full_date) AS current_price,
           max(full_date) FILTER (is_earlier) AS previous_date,
           arg_max(close_price, full_date) FILTER (is_earlier) AS previous_price
    FROM (SELECT *, full_date < max(full_date) OVER () AS is_earlier FROM bars)
    GROUP BY symbol
)
WHERE previous_price IS NOT NULL
