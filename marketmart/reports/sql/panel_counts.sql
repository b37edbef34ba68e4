-- The sizes of the news panel and of the indicator history.
SELECT (SELECT count(*) FROM latest_news) AS news_count,
       (SELECT count(*) FROM indicator_history) AS economic_count
