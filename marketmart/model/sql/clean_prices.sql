-- The loadable staged bars.
SELECT id, batch_id, symbol, full_date, open_price, high_price, low_price, close_price, volume
FROM loadable_prices
