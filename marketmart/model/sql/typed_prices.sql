-- Staged bars with typed values, and their first column that cannot be typed.
SELECT r.id, r.batch_id, r.symbol, d.full_date, o.price AS open_price, h.price AS high_price,
       l.price AS low_price, c.price AS close_price, v.whole AS volume,
       CASE WHEN d.text IS NOT NULL AND d.full_date IS NULL THEN ['trade_date', d.text]
            WHEN o.text IS NOT NULL AND o.price IS NULL THEN ['open_price', o.text]
            WHEN h.text IS NOT NULL AND h.price IS NULL THEN ['high_price', h.text]
            WHEN l.text IS NOT NULL AND l.price IS NULL THEN ['low_price', l.text]
            WHEN c.text IS NOT NULL AND c.price IS NULL THEN ['close_price', c.text]
            WHEN v.text IS NOT NULL AND v.whole IS NULL THEN ['volume', v.text] END AS fault,
       CAST([o.price, h.price, l.price, c.price, v.whole] AS VARCHAR) AS measures
FROM raw_stock_prices r
LEFT JOIN day_texts d ON d.text = r.trade_date
LEFT JOIN number_texts o ON o.text = r.open_price
LEFT JOIN number_texts h ON h.text = r.high_price
LEFT JOIN number_texts l ON l.text = r.low_price
LEFT JOIN number_texts c ON c.text = r.close_price
LEFT JOIN number_texts v ON v.text = r.volume
