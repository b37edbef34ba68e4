-- Each version of each staged observation.
WITH reported AS (
    SELECT series_id, full_date, batch_id, arg_max(value, id) AS value
    FROM loadable_observations GROUP BY ALL
), versions AS (
    SELECT * FROM reported
    QUALIFY value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY series_id, full_date ORDER BY batch_id)
)
SELECT series_id, full_date, CAST(row_number() OVER runs AS INTEGER) AS version, value,
       batch_id AS from_batch, lead(batch_id) OVER runs AS to_batch,
       value - lag(value) OVER runs AS revision
FROM versions
WINDOW runs AS (PARTITION BY series_id, full_date ORDER BY batch_id)
