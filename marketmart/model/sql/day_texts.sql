-- Every staged day text with the date it stands for, if any.
SELECT text,
       CASE WHEN regexp_full_match(left(text, 10), '\d{4}-\d{1,2}-\d{1,2}')
             AND NOT starts_with(text, '0000')
            THEN TRY_CAST(left(text, 10) AS DATE) END AS full_date
FROM (
    SELECT trade_date AS text FROM raw_stock_prices
    UNION SELECT published_at FROM raw_news_articles
    UNION SELECT series_date FROM raw_econ_data
)
