-- The staged observations that a load adds.
SELECT series_id, date_key, value, CAST(0 AS DECIMAL(8, 4)) AS change_percent
FROM loadable_observations ANTI JOIN stored_observations USING (series_id, date_key)
QUALIFY row_number() OVER (PARTITION BY series_id, date_key ORDER BY batch_id, value) = 1
