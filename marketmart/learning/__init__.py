"""Models trained on warehouse data: news sentiment, forecasts, trading profiles, risk factors."""
