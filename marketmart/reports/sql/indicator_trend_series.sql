-- The 730 days up to 2025-03-14 of each series, as aligned lists.
SELECT series_id, indicator_name, units,
       list(CAST(full_date AS VARCHAR) ORDER BY full_date) AS dates,
       list(CAST(value AS DOUBLE) ORDER BY full_date) AS readings
FROM observations WHERE full_date BETWEEN DATE '2023-03-15' AND DATE '2025-03-14'
GROUP BY ALL
