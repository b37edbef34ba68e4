-- The ten newest articles from a week before 2025-03-14.
SELECT CAST(row_number() OVER (ORDER BY full_date DESC, url, symbol, title, article_id) AS INTEGER)
           AS place,
       title, description, url, source_name, symbol, full_date
FROM articles WHERE full_date >= DATE '2025-03-07'
QUALIFY place <= 10
