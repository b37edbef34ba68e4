-- Each series' median gap up to 2025-03-14, the frequency it means, and whether it is overdue.
SELECT series_id, frequency AS stored_frequency,
       CASE WHEN median(gap) <= 4 THEN 'Daily' WHEN median(gap) <= 10 THEN 'Weekly'
            WHEN median(gap) <= 45 THEN 'Monthly' WHEN median(gap) <= 135 THEN 'Quarterly'
            ELSE 'Rarer' END AS measured_frequency,
       median(gap) AS usual_gap_days, max(full_date) AS last_date,
       DATE '2025-03-14' - max(full_date) > greatest(3 * median(gap), 7) AS is_overdue
FROM (
    SELECT series_id, full_date,
           full_date - lag(full_date) OVER (PARTITION BY series_id ORDER BY full_date) AS gap
    FROM observations WHERE full_date <= DATE '2025-03-14'
)
JOIN dim_economic_indicator USING (series_id)
WHERE gap IS NOT NULL
GROUP BY series_id, frequency
