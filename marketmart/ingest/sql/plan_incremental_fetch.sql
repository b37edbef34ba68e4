-- Each watched feed's latest stored day and the day to fetch from, as of 2025-03-14.
WITH feeds(feed, kind, step, first_day) AS (
    VALUES ('prices', 'symbol', 1, NULL), ('news', 'symbol', 0, DATE '2025-03-07'),
           ('econ', 'series', 1, DATE '2023-03-15')
), stored(feed, member_code, date_key) AS (
    SELECT 'prices', symbol, date_key FROM stored_prices
    UNION ALL SELECT 'news', symbol, date_key FROM articles
    UNION ALL SELECT 'econ', series_id, date_key FROM stored_observations
), latest AS (
    SELECT feed, member_code, max(full_date) AS last_date
    FROM stored JOIN calendar USING (date_key) WHERE full_date <= DATE '2025-03-14' GROUP BY ALL
)
SELECT DISTINCT feed, member_code, last_date,
       CAST(DATE '2025-03-14' - last_date AS INTEGER) AS days_behind,
       coalesce(last_date + step, first_day) AS fetch_from
FROM watchlist JOIN feeds USING (kind) LEFT JOIN latest USING (feed, member_code)
