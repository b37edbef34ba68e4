"""Data quality checks: constraint violations, anomalous bars, gaps and load reconciliation."""
