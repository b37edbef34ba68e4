-- The days with at least three urls and over three times the mean of the 30 before.
WITH days AS (
    SELECT symbol, full_date, count(DISTINCT url) AS url_count,
           count(DISTINCT nullif(source_name, '')) AS source_count
    FROM articles GROUP BY ALL
)
SELECT d.*, coalesce(sum(e.url_count), 0) / 30 AS baseline
FROM days d LEFT JOIN days e ON e.symbol = d.symbol AND d.full_date - e.full_date BETWEEN 1 AND 30
GROUP BY d.symbol, d.full_date, d.url_count, d.source_count
HAVING d.url_count >= 3 AND 10 * d.url_count > coalesce(sum(e.url_count), 0)
