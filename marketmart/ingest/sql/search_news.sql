-- Each watched symbol's 50 newest English mentions in the week up to 2025-03-14.
WITH tokens AS (
    SELECT corpus_id, title, url, source_name, published_at,
           unnest(regexp_split_to_array(concat_ws(' ', title, description), '[^A-Za-z0-9.]+'))
               AS run
    FROM news_corpus
    WHERE lang = 'en' AND CAST(published_at AS DATE) BETWEEN DATE '2025-03-07' AND DATE '2025-03-14'
), hits AS (
    SELECT DISTINCT member_code AS symbol, corpus_id, title, url, source_name, published_at
    FROM tokens JOIN watchlist ON lower(trim(run, '.')) = lower(member_code)
    WHERE kind = 'symbol' AND regexp_full_match(member_code, '[ -~]+')
)
SELECT symbol,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY published_at DESC, corpus_id)
            AS INTEGER) AS place,
       corpus_id, title, url, source_name, published_at
FROM hits
QUALIFY place <= 50
