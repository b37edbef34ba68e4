-- The facts that a price load adds, without their ids.
SELECT symbol, date_key, open_price, high_price, low_price, close_price, volume FROM new_price_facts
