-- The lowest symbol that each security reaches over links of weight 2 or more.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM co_mention_pairs WHERE shared_urls >= 2
), reached(symbol, origin) AS (
    SELECT symbol, symbol FROM dim_security
    UNION
    SELECT other, origin FROM reached JOIN links USING (symbol) WHERE origin < other
)
SELECT symbol, min(origin) AS group_symbol, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM links l WHERE l.symbol = r.symbol) AS link_count
FROM reached r GROUP BY symbol
