-- All observations after the merge. `steps` is the rounded change in units of 0.0001%.
WITH fetched AS (
    SELECT * FROM loadable_observations
    QUALIFY row_number() OVER (PARTITION BY series_id, date_key ORDER BY batch_id DESC, id DESC) = 1
), merged AS (
    SELECT series_id, date_key, coalesce(f.value, s.value) AS value,
           CASE WHEN s.id IS NULL THEN 'insert'
                WHEN f.id IS NULL OR f.value = s.value THEN 'keep'
                ELSE 'update' END AS action
    FROM fetched f FULL JOIN stored_observations s USING (series_id, date_key)
)
SELECT series_id, date_key, value,
       TRY_CAST(if(base <> 0, steps, 0) * 0.0001 AS DECIMAL(8, 4)) AS change_percent, action
FROM (
    SELECT *, CAST(CAST(value AS DECIMAL(30, 4)) * 10000 AS HUGEINT) AS now,
           lag(now) OVER (PARTITION BY series_id ORDER BY date_key) AS base,
           sign((now - base) * base)
               * ((abs(now - base) * 2000000 // abs(nullif(base, 0)) + 1) // 2) AS steps
    FROM merged
)
