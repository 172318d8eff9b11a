"""Ingestion of delivered CSV files into the staging tables."""
