"""Data quality checks for source data, load outcomes and output tables."""
