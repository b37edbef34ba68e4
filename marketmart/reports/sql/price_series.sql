-- The price history as aligned lists.
SELECT symbol, list(CAST(full_date AS VARCHAR) ORDER BY full_date) AS dates,
       list(CAST(close_price AS DOUBLE) ORDER BY full_date) AS prices,
       list(volume ORDER BY full_date) AS volumes
FROM price_history GROUP BY symbol
