-- Price facts with a positive close, their date and their security.
SELECT p.*, full_date, symbol, company_name, sector, industry, market_cap,
       CAST(close_price * 100 AS BIGINT) AS cents
FROM fact_prices p JOIN calendar USING (date_key) JOIN dim_security USING (security_key)
WHERE close_price > 0
