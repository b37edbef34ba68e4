-- The volume history as aligned lists.
SELECT symbol, dates, volumes FROM price_series
