"""Data quality checks on source data and validation before publishing."""
