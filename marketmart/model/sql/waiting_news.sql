-- The loadable articles of symbols that are neither stored nor staged with prices.
SELECT symbol, count(*) AS hit_count, count(DISTINCT url) AS url_count,
       min(batch_id) AS first_batch_id, max(full_date) AS newest_date
FROM loadable_articles
WHERE symbol NOT IN (SELECT symbol FROM dim_security UNION SELECT symbol FROM raw_stock_prices)
GROUP BY symbol
