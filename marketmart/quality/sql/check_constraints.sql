-- The violations per table and rule. A rule that does not apply is null and drops out.
WITH checked(table_name, key, member, day, complete, known) AS (
    SELECT 'raw_stock_prices', CAST(id AS VARCHAR), symbol, full_date,
           id IS NOT NULL AND symbol || trade_date || batch_id IS NOT NULL,
           symbol IN (SELECT symbol FROM dim_security)
    FROM raw_stock_prices LEFT JOIN day_texts ON text = trade_date
    UNION ALL
    SELECT 'raw_news_articles', id, symbol_searched, full_date,
           id IS NOT NULL AND symbol_searched || title || url || batch_id IS NOT NULL,
           symbol_searched IN (SELECT symbol FROM dim_security)
    FROM raw_news_articles LEFT JOIN day_texts ON text = published_at
    UNION ALL
    SELECT 'raw_econ_data', id, series_id, full_date,
           id IS NOT NULL AND series_id || series_date || batch_id IS NOT NULL,
           series_id IN (SELECT series_id FROM dim_economic_indicator)
    FROM raw_econ_data LEFT JOIN day_texts ON text = series_date
    UNION ALL
    SELECT 'dim_security', security_key, symbol, NULL, symbol || security_key IS NOT NULL, NULL
    FROM dim_security
    UNION ALL
    SELECT 'dim_economic_indicator', indicator_key, series_id, NULL,
           series_id || indicator_key IS NOT NULL, NULL
    FROM dim_economic_indicator
    UNION ALL
    SELECT 'fact_prices', id, security_key, full_date,
           '' || id || date_key || security_key IS NOT NULL,
           security_key IN (SELECT security_key FROM dim_security)
    FROM fact_prices LEFT JOIN calendar USING (date_key)
    UNION ALL
    SELECT 'fact_news', article_id, security_key, full_date,
           article_id || date_key || security_key || title || url IS NOT NULL,
           security_key IN (SELECT security_key FROM dim_security)
    FROM fact_news LEFT JOIN calendar USING (date_key)
    UNION ALL
    SELECT 'fact_economics', id, indicator_key, full_date,
           '' || id || date_key || indicator_key IS NOT NULL,
           indicator_key IN (SELECT indicator_key FROM dim_economic_indicator)
    FROM fact_economics LEFT JOIN calendar USING (date_key)
), tables AS (
    SELECT unnest([
        'raw_stock_prices', 'raw_news_articles', 'raw_econ_data', 'dim_security',
        'dim_economic_indicator', 'fact_prices', 'fact_news', 'fact_economics'
    ]) AS table_name
), counted AS (
    SELECT table_name, starts_with(table_name, 'dim') AS is_dimension,
           count(*) FILTER (NOT complete) AS not_null,
           count(complete) - count(DISTINCT [key]) FILTER (complete IS NOT NULL) AS primary_key,
           CASE WHEN is_dimension THEN count(member) - count(DISTINCT member)
                WHEN table_name NOT LIKE '%news%'
                THEN count(full_date) - count(DISTINCT (member, day)) FILTER (full_date IS NOT NULL)
           END AS "unique",
           if(is_dimension, NULL, count(complete) FILTER (known IS NOT TRUE)) AS entity_fk,
           if(is_dimension, NULL, count(complete) - count(full_date)) AS date_fk
    FROM tables LEFT JOIN checked USING (table_name) LEFT JOIN calendar ON full_date = day
    GROUP BY table_name
)
SELECT table_name, rule, violations
FROM counted UNPIVOT (violations FOR rule IN (not_null, primary_key, "unique", entity_fk, date_fk))
