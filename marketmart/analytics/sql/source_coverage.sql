-- Each source's urls, securities and top security per month.
WITH mentions AS (
    SELECT DISTINCT coalesce(source_name, '') AS source_name,
           CAST(date_trunc('month', full_date) AS DATE) AS month_start, symbol, url
    FROM articles
), leaders AS (
    SELECT source_name, month_start, symbol AS top_symbol, count(*) AS top_urls
    FROM mentions GROUP BY source_name, month_start, symbol
    QUALIFY row_number() OVER (
        PARTITION BY source_name, month_start ORDER BY top_urls DESC, symbol
    ) = 1
)
SELECT source_name, month_start, count(DISTINCT url) AS url_count,
       count(DISTINCT symbol) AS securities,
       url_count / sum(url_count) OVER (PARTITION BY month_start) AS month_share,
       top_symbol, top_urls
FROM mentions JOIN leaders USING (source_name, month_start)
GROUP BY source_name, month_start, top_symbol, top_urls
