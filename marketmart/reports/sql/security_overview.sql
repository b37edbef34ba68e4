-- One line per security, as of 2025-03-14.
SELECT symbol, s.company_name, latest_date, p.close_price, r.move AS price_change,
       (SELECT avg(volume) FROM bars b
        WHERE b.symbol = s.symbol AND b.full_date >= DATE '2025-02-12') AS avg_volume,
       coalesce(n.news_count, 0) AS news_count, headline
FROM dim_security s
LEFT JOIN latest_prices p USING (symbol)
LEFT JOIN latest_returns r USING (symbol)
LEFT JOIN (
    SELECT symbol, count(DISTINCT url) AS news_count,
           first(title ORDER BY full_date DESC, url, title) AS headline
    FROM articles WHERE full_date >= DATE '2025-03-07' GROUP BY symbol
) n USING (symbol)
