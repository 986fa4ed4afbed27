"""Data quality checks on the history tables: missing data, late arrivals and invalid values."""
