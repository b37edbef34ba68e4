-- The trading days between each bar and the security's next.
SELECT symbol, min(day) AS first_missing, max(day) AS last_missing,
       CAST(count(*) AS INTEGER) AS missing_days, next_date IS NULL AS still_open
FROM (
    SELECT *, lead(full_date) OVER (PARTITION BY symbol ORDER BY full_date) AS next_date FROM bars
)
JOIN (SELECT DISTINCT full_date AS day FROM bars)
  ON day > full_date AND day < coalesce(next_date, DATE '9999-12-31')
GROUP BY symbol, next_date
