-- The sizes of the staging and fact tables.
SELECT 'raw_stock_prices' AS table_name, count(*) AS row_count FROM raw_stock_prices
UNION ALL SELECT 'raw_news_articles', count(*) FROM raw_news_articles
UNION ALL SELECT 'raw_econ_data', count(*) FROM raw_econ_data
UNION ALL SELECT 'fact_prices', count(*) FROM fact_prices
UNION ALL SELECT 'fact_news', count(*) FROM fact_news
UNION ALL SELECT 'fact_economics', count(*) FROM fact_economics
