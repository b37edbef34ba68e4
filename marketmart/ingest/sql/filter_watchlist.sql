-- The staged rows of listed members, or of the default ones for a kind without entries.
WITH watched AS (
    SELECT member_code, kind FROM watchlist
    UNION
    SELECT unnest(codes), kind
    FROM (
        VALUES ('symbol', ['AAPL', 'MSFT', 'GOOGL', 'TSLA']),
               ('series', ['GDP', 'UNRATE', 'CPIAUCSL', 'FEDFUNDS'])
    ) AS defaults(kind, codes)
    WHERE kind NOT IN (SELECT kind FROM watchlist)
), staged(table_name, id, batch_id, member_code, kind) AS (
    SELECT 'raw_stock_prices', id, batch_id, symbol, 'symbol' FROM raw_stock_prices
    UNION ALL
    SELECT 'raw_news_articles', id, batch_id, symbol_searched, 'symbol' FROM raw_news_articles
    UNION ALL
    SELECT 'raw_econ_data', id, batch_id, series_id, 'series' FROM raw_econ_data
)
SELECT table_name, id, batch_id, member_code FROM staged JOIN watched USING (member_code, kind)
