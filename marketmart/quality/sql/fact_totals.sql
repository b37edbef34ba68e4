-- Control totals per fact table and member.
WITH facts(table_name, member_code, date_key, amount, change) AS (
    SELECT 'fact_economics', series_id, date_key, value, change_percent FROM stored_observations
    UNION ALL
    SELECT 'fact_prices', symbol, date_key, close_price, NULL FROM stored_prices
    UNION ALL
    SELECT 'fact_news', symbol, date_key, length(title), NULL
    FROM fact_news JOIN dim_security USING (security_key)
)
SELECT table_name, member_code, count(*) AS row_count, min(date_key) AS first_key,
       max(date_key) AS last_key, sum(amount) AS total, sum(change) AS change_total
FROM facts GROUP BY ALL
