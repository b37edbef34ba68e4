-- A strict attempt on staging as it is, and one without its dirty rows.
WITH feeds(table_name, staging, conflicts, facts_before, added) AS (
    SELECT 'fact_prices', 'raw_stock_prices',
           (SELECT count(DISTINCT (symbol, date_key))
            FROM loadable_prices r JOIN new_price_facts n USING (symbol, date_key)
            WHERE r.measures <> n.measures),
           (SELECT count(*) FROM fact_prices), (SELECT count(*) FROM new_price_facts)
    UNION ALL
    SELECT 'fact_news', 'raw_news_articles', 0,
           (SELECT count(*) FROM fact_news), (SELECT count(*) FROM new_news_facts)
    UNION ALL
    SELECT 'fact_economics', 'raw_econ_data',
           (SELECT count(DISTINCT (series_id, date_key))
            FROM loadable_observations r JOIN new_economic_facts n USING (series_id, date_key)
            WHERE r.value <> n.value),
           (SELECT count(*) FROM fact_economics), (SELECT count(*) FROM new_economic_facts)
), attempts AS (
    SELECT 1 AS attempt, table_name,
           (SELECT count(*) FROM quarantine_staged_rows q WHERE q.table_name = staging) AS bad_rows,
           conflicts, facts_before, added
    FROM feeds
    UNION ALL SELECT 2, table_name, 0, 0, facts_before, added FROM feeds
)
SELECT attempt, table_name, bad_rows, conflicts,
       sum(bad_rows + conflicts) OVER (PARTITION BY attempt) = 0 AS committed,
       facts_before, facts_before + if(committed, added, 0) AS facts_after
FROM attempts
