-- The facts that a news load adds, without their ids.
SELECT symbol, url, date_key, title, description, source_name, sentiment_score FROM new_news_facts
