WITH closes AS (
    SELECT security_key, date_key, arg_max(close_price * factor, id) AS level
    FROM adjusted_bars GROUP BY ALL
),
changes AS (
    SELECT security_key, date_key,
           level / lag(level) OVER (PARTITION BY security_key ORDER BY date_key) - 1 AS change
    FROM closes QUALIFY change IS NOT NULL
),
scenarios AS (SELECT date_key, avg(change) AS market FROM changes GROUP BY ALL),
positions AS (
    SELECT security_key, market_cap,
           unnest(['security', 'sector', 'portfolio']) AS level,
           unnest([symbol, coalesce(sector, 'Unknown'), '']) AS name
    FROM dim_security WHERE market_cap > 0
),
losses AS (
    SELECT level, name, date_key, sum(market_cap) AS exposure,
           -sum(market_cap * coalesce(change, market)) AS loss
    FROM positions CROSS JOIN scenarios LEFT JOIN changes USING (security_key, date_key)
    GROUP BY ALL
),
tails AS (
    SELECT * FROM losses
    QUALIFY row_number() OVER (
        PARTITION BY level, name ORDER BY round(loss / exposure, 12) DESC, date_key
    ) <= (SELECT ceil(count(*) / 100) FROM scenarios)
),
contributions AS (
    SELECT level, name, avg(loss) AS contribution FROM losses
    WHERE date_key IN (SELECT date_key FROM tails WHERE level = 'portfolio') GROUP BY ALL
)
SELECT level, name, CAST(exposure AS DECIMAL(38, 0)) AS exposure, min(loss) AS value_at_risk,
       avg(loss) AS expected_shortfall, contribution
FROM tails JOIN contributions USING (level, name) GROUP BY ALL
