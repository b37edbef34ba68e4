-- The outcome of every staged observation, counted per batch.
SELECT r.batch_id,
       CASE WHEN d.full_date IS NULL OR (v.text IS NOT NULL AND reading IS NULL) THEN 'rejected'
            WHEN reading IS NULL THEN 'no_value'
            WHEN c.date_key IS NULL THEN 'outside_calendar'
            WHEN s.value = reading THEN 'stored_same'
            WHEN s.id IS NOT NULL THEN 'stored_differs'
            WHEN w.id = r.id THEN 'loaded'
            WHEN w.value = reading THEN 'duplicate'
            ELSE 'conflict' END AS outcome,
       count(*) AS row_count, count(DISTINCT r.series_id) AS series
FROM raw_econ_data r
LEFT JOIN day_texts d ON d.text = r.series_date
LEFT JOIN number_texts v ON v.text = r.series_value
LEFT JOIN calendar c ON c.full_date = d.full_date
LEFT JOIN stored_observations s ON s.series_id = r.series_id AND s.date_key = c.date_key
LEFT JOIN (
    SELECT * FROM loadable_observations
    QUALIFY row_number() OVER (PARTITION BY series_id, date_key ORDER BY batch_id, value, id) = 1
) w ON w.series_id = r.series_id AND w.date_key = c.date_key
GROUP BY ALL
