"""Data quality checks on staged data: duplicates, model coverage and consistency."""
