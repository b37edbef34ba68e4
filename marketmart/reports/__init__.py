"""Datasets for the market overview page: latest moves, recent prices, news and indicators."""
