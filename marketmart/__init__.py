"""A market data warehouse on Spark that loads feeds into a star schema and builds reports."""

__version__ = "0.1.0"
