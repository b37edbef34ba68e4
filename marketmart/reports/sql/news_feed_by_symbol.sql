-- Each security's ten newest articles from a week before 2025-03-14.
SELECT symbol,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY full_date DESC, url, title, article_id)
            AS INTEGER) AS place,
       article_id, strftime(full_date, '%b %d, %Y') AS date_label, title,
       nullif(left(description, 150), '') || if(length(description) > 150, '...', '') AS snippet,
       url, source_name
FROM articles WHERE full_date >= DATE '2025-03-07'
QUALIFY place <= 10
