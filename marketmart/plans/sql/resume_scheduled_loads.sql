-- What each batch adds. An article is due once its symbol is known, and loads with the earliest
-- due articles of its url.
WITH securities AS (
    SELECT symbol, min(batch_id) AS batch_id
    FROM raw_stock_prices ANTI JOIN dim_security USING (symbol) GROUP BY symbol
), additions(table_name, batch_id) AS (
    SELECT 'dim_security', batch_id FROM securities
    UNION ALL
    SELECT 'dim_economic_indicator', min(batch_id)
    FROM raw_econ_data ANTI JOIN dim_economic_indicator USING (series_id) GROUP BY series_id
    UNION ALL
    SELECT 'fact_prices', batch_id FROM new_price_facts
    UNION ALL
    SELECT 'fact_economics', min(batch_id)
    FROM loadable_observations SEMI JOIN new_economic_facts USING (series_id, date_key)
    GROUP BY series_id, date_key
    UNION ALL
    SELECT 'fact_news', greatest(n.batch_id, s.batch_id) AS due
    FROM new_news_facts n LEFT JOIN securities s USING (symbol)
    QUALIFY due = min(due) OVER (PARTITION BY url)
), sizes(table_name, stored) AS (
    SELECT 'dim_security', count(*) FROM dim_security
    UNION ALL SELECT 'dim_economic_indicator', count(*) FROM dim_economic_indicator
    UNION ALL SELECT * FROM table_counts WHERE starts_with(table_name, 'fact')
), runs AS (
    SELECT *, unnest((
        SELECT list(batch_id) FROM (
            SELECT batch_id FROM raw_stock_prices
            UNION SELECT batch_id FROM raw_news_articles
            UNION SELECT batch_id FROM raw_econ_data
        )
    )) AS batch_id
    FROM sizes
)
SELECT batch_id, table_name, count(a.batch_id) AS added_rows,
       CAST(stored + sum(added_rows) OVER (PARTITION BY table_name ORDER BY batch_id) AS BIGINT)
           AS total_rows
FROM runs LEFT JOIN additions a USING (table_name, batch_id)
GROUP BY batch_id, table_name, stored
