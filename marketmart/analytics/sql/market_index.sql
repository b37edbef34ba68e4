-- The chained mean returns of each sector and of the market.
SELECT *, 100 * product(1 + mean_return / 100) OVER (PARTITION BY level, sector ORDER BY full_date)
              AS index_value
FROM (
    SELECT 'sector' AS level, coalesce(sector, 'Unknown') AS sector, full_date,
           count(*) AS members, avg(move) AS mean_return
    FROM bar_returns GROUP BY ALL
    UNION ALL
    SELECT 'market', '', full_date, count(*), avg(move) FROM bar_returns GROUP BY full_date
)
