-- The closes and volumes from 30 days before 2025-03-14.
SELECT full_date, symbol, company_name, close_price, volume
FROM fact_prices JOIN calendar USING (date_key) JOIN dim_security USING (security_key)
WHERE full_date >= DATE '2025-02-12'
