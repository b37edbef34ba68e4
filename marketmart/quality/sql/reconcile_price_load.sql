-- The outcome of every staged bar, counted per batch.
SELECT r.batch_id,
       CASE WHEN r.fault IS NOT NULL THEN 'rejected'
            WHEN coalesce(r.close_price, 0) <= 0 THEN 'no_close'
            WHEN c.date_key IS NULL THEN 'outside_calendar'
            WHEN s.measures = r.measures THEN 'stored_same'
            WHEN s.id IS NOT NULL THEN 'stored_differs'
            WHEN n.id = r.id THEN 'loaded'
            WHEN n.measures = r.measures THEN 'duplicate'
            ELSE 'conflict' END AS outcome,
       count(*) AS row_count, count(DISTINCT r.symbol) AS symbols
FROM typed_prices r
LEFT JOIN calendar c ON c.full_date = r.full_date
LEFT JOIN stored_prices s ON s.symbol = r.symbol AND s.date_key = c.date_key
LEFT JOIN new_price_facts n ON n.symbol = r.symbol AND n.date_key = c.date_key
GROUP BY ALL
