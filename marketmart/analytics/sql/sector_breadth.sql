-- The latest returns by industry, by sector and overall.
SELECT CASE grouping(s, i) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END AS level,
       coalesce(s, '') AS sector, coalesce(i, '') AS industry, count(*) AS securities,
       count(*) FILTER (move > 0) AS gainers, count(*) FILTER (move < 0) AS losers,
       count(*) FILTER (move = 0) AS unchanged, avg(move) AS mean_change,
       sum(move * market_cap) FILTER (market_cap > 0) / sum(market_cap) FILTER (market_cap > 0)
           AS weighted_change
FROM (
    SELECT coalesce(sector, 'Unknown') AS s, coalesce(industry, 'Unknown') AS i, move, market_cap
    FROM latest_returns
)
GROUP BY ROLLUP (s, i) HAVING count(*) > 0
