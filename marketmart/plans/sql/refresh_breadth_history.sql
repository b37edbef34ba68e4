-- The daily breadth of the stored and the new bars together.
WITH closes AS (
    SELECT symbol, full_date, cents FROM bars
    UNION ALL SELECT symbol, full_date, CAST(close_price * 100 AS BIGINT) FROM new_price_facts
), moves AS (
    SELECT full_date, lag(cents) OVER (PARTITION BY symbol ORDER BY full_date) AS base,
           100 * (cents - base) / base AS move
    FROM closes
)
SELECT full_date, count(*) FILTER (move > 0) AS gainers, count(*) FILTER (move < 0) AS losers,
       count(*) FILTER (move = 0) AS unchanged,
       coalesce(avg(move) FILTER (move > 0), 0) AS avg_gain,
       coalesce(avg(move) FILTER (move < 0), 0) AS avg_loss,
       CAST(sum(gainers - losers) OVER (ORDER BY full_date) AS BIGINT) AS advance_decline,
       full_date NOT IN (SELECT full_date FROM bar_returns) AS is_new
FROM moves WHERE move IS NOT NULL
GROUP BY full_date
