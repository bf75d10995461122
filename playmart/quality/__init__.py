"""Data quality checks for source data, catalog matching and the loaded warehouse."""
