-- The staged articles that a load adds.
SELECT *, CAST(0 AS DECIMAL(3, 2)) AS sentiment_score
FROM loadable_articles
WHERE url NOT IN (SELECT url FROM fact_news)
  AND symbol IN (SELECT symbol FROM dim_security UNION SELECT symbol FROM raw_stock_prices)
