-- Control totals of the stored and the new facts. `steps` is a rounded change in 0.0001%.
WITH economics AS (
    SELECT *, CAST(CAST(value AS DECIMAL(30, 4)) * 10000 AS HUGEINT) AS now,
           lag(now) OVER (PARTITION BY series_id ORDER BY date_key) AS base,
           sign((now - base) * base)
               * ((abs(now - base) * 2000000 // abs(nullif(base, 0)) + 1) // 2) AS steps
    FROM (
        SELECT series_id, date_key, value FROM stored_observations
        UNION ALL SELECT series_id, date_key, value FROM new_economic_facts
    )
), facts(table_name, member_code, date_key, amount, change) AS (
    SELECT 'fact_economics', series_id, date_key, value,
           TRY_CAST(if(base <> 0, steps, 0) * 0.0001 AS DECIMAL(8, 4))
    FROM economics
    UNION ALL SELECT 'fact_prices', symbol, date_key, close_price, NULL FROM stored_prices
    UNION ALL SELECT 'fact_prices', symbol, date_key, close_price, NULL FROM new_price_facts
    UNION ALL SELECT 'fact_news', symbol, date_key, length(title), NULL FROM new_news_facts
    UNION ALL
    SELECT 'fact_news', symbol, date_key, length(title), NULL
    FROM fact_news JOIN dim_security USING (security_key)
)
SELECT table_name, member_code, count(*) AS row_count, min(date_key) AS first_key,
       max(date_key) AS last_key, sum(amount) AS total, sum(change) AS change_total
FROM facts GROUP BY ALL
