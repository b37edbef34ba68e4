-- The last fetched loadable bar of each symbol and day.
SELECT * FROM loadable_prices
QUALIFY row_number() OVER (PARTITION BY symbol, date_key ORDER BY batch_id DESC, id DESC) = 1
