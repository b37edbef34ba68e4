-- Each symbol's 100 newest staged days, as last fetched.
SELECT symbol,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY full_date DESC) AS INTEGER) AS place,
       full_date, id, open_price, high_price, low_price, close_price, volume
FROM (
    SELECT * FROM raw_stock_prices JOIN day_texts ON text = trade_date WHERE full_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, full_date ORDER BY batch_id DESC, id DESC) = 1
)
QUALIFY place <= 100
