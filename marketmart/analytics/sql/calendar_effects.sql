-- Returns and volume by calendar attribute.
SELECT attribute, CAST(number AS INTEGER) AS attribute_value, count(*) AS bar_count,
       count(DISTINCT security_key) AS securities, count(*) FILTER (move > 0) AS gainers,
       avg(move) AS mean_return, median(move) AS median_return, avg(volume) AS avg_volume
FROM (
    SELECT *, unnest(['weekday', 'month', 'quarter', 'year']) AS attribute,
           unnest([isodow(full_date), month(full_date), quarter(full_date), year(full_date)])
               AS number
    FROM bar_returns
)
GROUP BY ALL
