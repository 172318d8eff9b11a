"""Predict audits and annual revenue from the first quarters of an entity's tax data."""
