-- The staged bars that may become facts.
SELECT * FROM typed_prices JOIN calendar USING (full_date) WHERE fault IS NULL AND close_price > 0
