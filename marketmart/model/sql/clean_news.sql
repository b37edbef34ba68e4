-- The loadable staged articles.
SELECT id, batch_id, symbol_searched, full_date, title, description, url, source_name
FROM loadable_articles
