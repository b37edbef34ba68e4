-- The securities with at least 0.2% of a month's articles.
SELECT month_start, symbol,
       CAST(sum(count(*)) OVER (PARTITION BY month_start) AS BIGINT) AS month_articles,
       count(*) AS article_estimate
FROM (SELECT symbol, CAST(date_trunc('month', full_date) AS DATE) AS month_start FROM articles)
GROUP BY month_start, symbol
QUALIFY 500 * article_estimate >= month_articles
