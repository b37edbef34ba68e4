-- Each month of each series' span with its latest observed month by then.
WITH grid AS (
    SELECT series_id,
           CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))
                AS DATE) AS month
    FROM series_months GROUP BY series_id
)
SELECT g.series_id, month AS month_start,
       if(month = m.month_start, observation_count, 0) AS observation_count,
       if(month = m.month_start, mean_value, NULL) AS mean_value, end_date, end_value
FROM grid g ASOF JOIN series_months m ON m.series_id = g.series_id AND month >= m.month_start
