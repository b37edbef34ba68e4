-- Distinct articles and search hits per symbol and day.
SELECT symbol, full_date, count(DISTINCT url) AS article_count, count(*) AS hit_count,
       min(batch_id) AS first_batch_id
FROM loadable_articles GROUP BY ALL
