-- The loadable staged observations.
SELECT id, batch_id, series_id, full_date, value FROM loadable_observations
