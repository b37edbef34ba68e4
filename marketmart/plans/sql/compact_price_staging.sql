-- The first of each set of staged bars with equal texts.
SELECT id, batch_id, symbol, trade_date, open_price, high_price, low_price, close_price, volume,
       count(*) OVER same AS copies, max(batch_id) OVER same AS last_batch_id
FROM raw_stock_prices
WINDOW same AS (
    PARTITION BY symbol, trade_date, open_price, high_price, low_price, close_price, volume
)
QUALIFY row_number() OVER (same ORDER BY batch_id, id) = 1
