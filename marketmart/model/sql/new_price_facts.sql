-- The staged bars that a load adds. The id is the staged row's.
SELECT * FROM loadable_prices ANTI JOIN stored_prices USING (symbol, date_key)
QUALIFY row_number() OVER (
    PARTITION BY symbol, date_key
    ORDER BY batch_id, open_price, high_price, low_price, close_price, volume, id
) = 1
