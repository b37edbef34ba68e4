-- Each news day with the close before it and the bars from it on.
SELECT symbol, news_date, url_count, base_close, reaction_date,
       CAST((closes[1] - base_close) * 100 AS DOUBLE) / base_close AS change_1,
       CAST((closes[5] - base_close) * 100 AS DOUBLE) / base_close AS change_5
FROM (
    SELECT symbol, news_date, url_count,
           arg_max(close_price, full_date) FILTER (full_date < news_date) AS base_close,
           min(full_date) FILTER (full_date >= news_date) AS reaction_date,
           arg_min(close_price, full_date, 5) FILTER (full_date >= news_date) AS closes
    FROM (
        SELECT symbol, full_date AS news_date, count(DISTINCT url) AS url_count
        FROM articles GROUP BY ALL
    )
    LEFT JOIN bars USING (symbol)
    GROUP BY ALL
)
