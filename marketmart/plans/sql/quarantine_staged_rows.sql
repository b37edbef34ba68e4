-- The staged rows with a bad text, each with its first one.
WITH faults(table_name, id, batch_id, fault) AS (
    SELECT 'raw_stock_prices', id, batch_id, fault FROM typed_prices
    UNION ALL
    SELECT 'raw_news_articles', id, batch_id, ['published_at', text]
    FROM raw_news_articles JOIN day_texts ON text = published_at WHERE full_date IS NULL
    UNION ALL
    SELECT 'raw_econ_data', id, batch_id,
           CASE WHEN d.text IS NOT NULL AND full_date IS NULL THEN ['series_date', d.text]
                WHEN n.text IS NOT NULL AND reading IS NULL THEN ['series_value', n.text] END
    FROM raw_econ_data
    LEFT JOIN day_texts d ON d.text = series_date
    LEFT JOIN number_texts n ON n.text = series_value
)
SELECT table_name, id, batch_id, fault[1] AS column_name, fault[2] AS bad_text,
       if(column_name IN ('trade_date', 'published_at', 'series_date'), 'bad_date', 'bad_number')
           AS reason
FROM faults WHERE fault IS NOT NULL
