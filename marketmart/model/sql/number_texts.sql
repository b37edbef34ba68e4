-- Every staged number text with its value as a price, a reading and a volume, if it has one.
SELECT text,
       CASE WHEN is_decimal THEN TRY_CAST(bare AS DECIMAL(10, 2)) END AS price,
       CASE WHEN is_decimal THEN TRY_CAST(bare AS DECIMAL(15, 4)) END AS reading,
       CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN TRY_CAST(bare AS BIGINT) END AS whole
FROM (
    SELECT text, regexp_replace(text, '^\s+|\s+$', '', 'g') AS bare,
           regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_decimal
    FROM (
        SELECT unnest([open_price, high_price, low_price, close_price, volume]) AS text
        FROM raw_stock_prices
        UNION SELECT series_value FROM raw_econ_data
    )
)
