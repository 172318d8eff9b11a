"""Warehouse jobs: star schema builds, incremental updates and audit count publishing."""
