-- Every two securities that share a url.
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS urls
    FROM (SELECT DISTINCT symbol, url FROM articles WHERE url <> '')
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_urls, a.urls AS urls_a,
       b.urls AS urls_b, shared_urls / (a.urls + b.urls - shared_urls) AS overlap
FROM mentions a JOIN mentions b ON a.url = b.url AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.urls, b.urls
