-- Economic facts with their series id.
SELECT e.*, series_id FROM fact_economics e JOIN dim_economic_indicator USING (indicator_key)
