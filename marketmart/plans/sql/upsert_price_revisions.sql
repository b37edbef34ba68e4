-- The last fetched bars that are new or differ from the stored ones.
SELECT symbol, date_key, if(s.id IS NULL, 'insert', 'update') AS action, r.open_price, r.high_price,
       r.low_price, r.close_price, r.volume, s.close_price AS old_close
FROM last_fetched_prices r LEFT JOIN stored_prices s USING (symbol, date_key)
WHERE r.measures IS DISTINCT FROM s.measures
