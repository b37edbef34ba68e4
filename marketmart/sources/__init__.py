"""Data sources and sinks: the warehouse, table exports, web feeds and databases."""
