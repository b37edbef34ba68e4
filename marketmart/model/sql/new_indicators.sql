-- The indicators that a load adds, without their keys.
SELECT series_id, series_name AS indicator_name, series_name AS description,
       coalesce(known.units, 'Units') AS units,
       if(series_id IN ('GDP', 'TOTALOUT'), 'Quarterly', 'Monthly') AS frequency
FROM raw_econ_data
ANTI JOIN dim_economic_indicator USING (series_id)
LEFT JOIN (
    VALUES ('GDP', 'Billions of Dollars'), ('UNRATE', 'Percent'),
           ('CPIAUCSL', 'Index 1982-1984=100'), ('FEDFUNDS', 'Percent'),
           ('TOTALOUT', 'Billions of Dollars'), ('IDLERATE', 'Percent')
) AS known(series_id, units) USING (series_id)
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY batch_id, series_name) = 1
