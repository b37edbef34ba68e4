-- Bars with the product of the multipliers of their security's later splits and dividends.
WITH standing AS (
    SELECT a.* FROM corporate_actions a JOIN calendar USING (date_key)
    WHERE date_key <= 20250314
    QUALIFY row_number() OVER (PARTITION BY security_key, date_key ORDER BY id DESC) = 1
),
based AS (
    SELECT s.*, (
        SELECT arg_max(b.close_price, (b.date_key, b.id)) FROM bars b
        WHERE b.security_key = s.security_key AND b.date_key < s.date_key
    ) AS base
    FROM standing s
)
SELECT b.*, coalesce((
    SELECT product(
        CASE WHEN dividend > 0 AND dividend < base THEN 1 - dividend / base ELSE 1 END
        / CASE WHEN split_ratio > 0 THEN split_ratio ELSE 1 END)
    FROM based a WHERE a.security_key = b.security_key AND a.date_key > b.date_key
), 1) AS factor
FROM bars b
