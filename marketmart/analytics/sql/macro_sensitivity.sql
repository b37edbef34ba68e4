-- The correlation of sectors' monthly returns with series' monthly moves.
WITH sectors AS (
    SELECT coalesce(sector, 'Unknown') AS sector,
           CAST(date_trunc('month', full_date) AS DATE) AS month_start, avg(move) AS mean_return
    FROM bar_returns GROUP BY ALL
), steps AS (
    SELECT m.series_id, m.month_start, m.end_value - p.end_value AS step
    FROM series_months m JOIN series_months p
      ON p.series_id = m.series_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
)
SELECT sector, series_id, count(*) AS month_count,
       if(min(step) < max(step) AND min(mean_return) < max(mean_return),
          corr(mean_return, step), NULL) AS correlation
FROM sectors JOIN steps USING (month_start)
GROUP BY ALL HAVING count(*) >= 6
