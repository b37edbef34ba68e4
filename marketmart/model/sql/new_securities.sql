-- The securities that a load adds, without their keys.
SELECT DISTINCT symbol, coalesce(name, split_part(symbol, '.', 1)) AS company_name,
       if(name IS NULL, 'Unknown', 'Technology') AS sector,
       if(name IS NULL, 'Unknown', 'Software') AS industry, CAST(0 AS BIGINT) AS market_cap
FROM raw_stock_prices
ANTI JOIN dim_security USING (symbol)
LEFT JOIN (
    VALUES ('AAPL', 'Apple Inc.'), ('MSFT', 'Microsoft Corporation'), ('GOOGL', 'Alphabet Inc.'),
           ('TSLA', 'Tesla, Inc.'), ('QORVEX', 'Qorvex Labs')
) AS companies(symbol, name) USING (symbol)
