-- The facts that a deduplicating news load adds, without their ids.
SELECT symbol, url, date_key, title, description, source_name, sentiment_score FROM new_news_facts
QUALIFY row_number() OVER (PARTITION BY symbol, url ORDER BY batch_id, id) = 1
