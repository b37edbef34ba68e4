-- The staged articles that are dated in the calendar.
SELECT r.*, symbol_searched AS symbol, full_date, date_key
FROM raw_news_articles r JOIN day_texts d ON d.text = r.published_at JOIN calendar USING (full_date)
