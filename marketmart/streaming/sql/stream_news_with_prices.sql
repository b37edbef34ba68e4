-- Distinct articles with their symbol's last fetched bar of the same day.
SELECT DISTINCT symbol, full_date, url, open_price, close_price, volume
FROM loadable_articles JOIN last_fetched_prices USING (symbol, full_date)
