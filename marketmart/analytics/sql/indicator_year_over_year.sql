-- Each observation against the latest one up to a year before.
SELECT o.series_id, o.full_date, o.value, b.full_date AS base_date, b.value AS base_value,
       100 * CAST(o.value - b.value AS DOUBLE) / nullif(b.value, 0) AS yoy_percent
FROM observations o ASOF LEFT JOIN observations b
  ON b.series_id = o.series_id AND CAST(o.full_date - INTERVAL 1 YEAR AS DATE) >= b.full_date
