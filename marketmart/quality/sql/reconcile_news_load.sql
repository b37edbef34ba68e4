-- The outcome of every staged article, counted per batch.
SELECT batch_id,
       CASE WHEN text IS NOT NULL AND full_date IS NULL THEN 'rejected'
            WHEN date_key IS NULL THEN 'outside_calendar'
            WHEN url IN (SELECT url FROM fact_news) THEN 'stored_url'
            WHEN id IN (SELECT id FROM new_news_facts) THEN 'loaded'
            ELSE 'waiting' END AS outcome,
       count(*) AS row_count, count(DISTINCT url) AS urls
FROM raw_news_articles
LEFT JOIN day_texts ON text = published_at
LEFT JOIN calendar USING (full_date)
GROUP BY 1, 2
