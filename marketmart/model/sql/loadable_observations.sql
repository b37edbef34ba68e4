-- The staged observations that may become facts.
SELECT r.id, r.batch_id, r.series_id, full_date, date_key, n.reading AS value
FROM raw_econ_data r
JOIN day_texts d ON d.text = r.series_date
JOIN calendar USING (full_date)
JOIN number_texts n ON n.text = r.series_value
WHERE n.reading IS NOT NULL
