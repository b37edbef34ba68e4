-- Each series' months with observations.
SELECT series_id, CAST(date_trunc('month', full_date) AS DATE) AS month_start,
       count(*) AS observation_count, avg(value) AS mean_value, max(full_date) AS end_date,
       arg_max(value, full_date) AS end_value
FROM observations GROUP BY ALL
