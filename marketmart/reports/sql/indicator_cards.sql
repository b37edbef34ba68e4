-- The eight newest observations with their labels.
SELECT CAST(row_number() OVER (ORDER BY full_date DESC, indicator_name, series_id) AS INTEGER)
           AS place,
       series_id, indicator_name, strftime(full_date, '%b %d, %Y') AS date_label, value,
       CASE WHEN change_percent > 0 THEN 'up' WHEN change_percent < 0 THEN 'down' END AS direction,
       printf('%.2f%%', CAST(nullif(change_percent, 0) AS DOUBLE)) AS change_label
FROM indicator_history
QUALIFY place <= 8
