-- The staged observations with a value in the 730 days up to 2025-03-14.
SELECT id, series_id, full_date, series_value
FROM raw_econ_data JOIN day_texts ON text = series_date
WHERE full_date BETWEEN DATE '2023-03-15' AND DATE '2025-03-14' AND series_value <> '.'
