-- Price facts with their symbol, and their measures as one comparable text.
SELECT p.*, symbol,
       CAST([open_price, high_price, low_price, close_price, volume] AS VARCHAR) AS measures
FROM fact_prices p JOIN dim_security USING (security_key)
