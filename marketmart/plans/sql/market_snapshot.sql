-- The published series records and the summary record.
SELECT 'series' AS record_type, * FROM price_series
UNION ALL BY NAME
SELECT 'summary' AS record_type, '' AS symbol, * FROM market_breadth POSITIONAL JOIN panel_counts
