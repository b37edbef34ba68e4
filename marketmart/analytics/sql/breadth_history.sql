-- Gainers and losers per day, with the advance-decline line.
SELECT full_date, count(*) FILTER (move > 0) AS gainers, count(*) FILTER (move < 0) AS losers,
       count(*) FILTER (move = 0) AS unchanged,
       coalesce(avg(move) FILTER (move > 0), 0) AS avg_gain,
       coalesce(avg(move) FILTER (move < 0), 0) AS avg_loss,
       CAST(sum(gainers - losers) OVER (ORDER BY full_date) AS BIGINT) AS advance_decline
FROM bar_returns GROUP BY full_date
