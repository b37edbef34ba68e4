-- The 20-bar and 50-bar means, compared through their totals in cents.
WITH totals AS (
    SELECT symbol, full_date, row_number() OVER history AS number,
           if(number >= 20, sum(cents) OVER (history ROWS 19 PRECEDING), NULL) AS short,
           if(number >= 50, sum(cents) OVER (history ROWS 49 PRECEDING), NULL) AS long,
           sign(5 * short - 2 * long) AS side
    FROM bars
    WINDOW history AS (PARTITION BY symbol ORDER BY full_date)
)
SELECT symbol, full_date, short / 2000 AS sma_20, long / 5000 AS sma_50,
       CASE WHEN side <> lag(side) OVER (PARTITION BY symbol ORDER BY full_date)
            THEN CASE side WHEN 1 THEN 'up' WHEN -1 THEN 'down' END END AS crossing
FROM totals
