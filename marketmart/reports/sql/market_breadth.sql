-- The price changes, summed up.
SELECT count(*) AS total_securities,
       CAST(sum(CAST(price_change > 0 AS INTEGER)) AS BIGINT) AS gainers,
       CAST(sum(CAST(price_change < 0 AS INTEGER)) AS BIGINT) AS losers,
       CAST(sum(CAST(price_change = 0 AS INTEGER)) AS BIGINT) AS unchanged,
       CAST(coalesce(round_even(avg(price_change) FILTER (price_change > 0), 2), 0)
            AS DECIMAL(18, 2)) AS avg_gain,
       CAST(coalesce(round_even(avg(price_change) FILTER (price_change < 0), 2), 0)
            AS DECIMAL(18, 2)) AS avg_loss
FROM price_changes
