-- Each security's five most correlated peers, by comparing it with all of them.
SELECT symbol,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 6) DESC, peer_symbol)
            AS INTEGER) AS place,
       peer_symbol, shared_days, correlation
FROM (
    SELECT a.symbol, b.symbol AS peer_symbol, count(*) AS shared_days,
           corr(a.move, b.move) AS correlation
    FROM bar_returns a JOIN bar_returns b USING (industry, full_date)
    WHERE a.symbol <> b.symbol AND industry <> 'Unknown'
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
)
QUALIFY place <= 5
