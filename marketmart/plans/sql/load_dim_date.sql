-- The calendar dimension, with the number of facts on each day.
SELECT date_key, full_date, rpad(dayname(full_date), 9, ' ') AS day_name,
       rpad(monthname(full_date), 9, ' ') AS month_name,
       CAST(month(full_date) AS INTEGER) AS month_num,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year,
       isodow(full_date) > 5 AS is_weekend, false AS is_holiday, count(fact_key) AS fact_rows
FROM calendar
LEFT JOIN (
    SELECT date_key AS fact_key FROM fact_prices
    UNION ALL SELECT date_key FROM fact_news
    UNION ALL SELECT date_key FROM fact_economics
) ON fact_key = date_key
GROUP BY date_key, full_date
