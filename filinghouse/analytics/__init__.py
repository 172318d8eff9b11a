"""Audit analytics: trends, threshold impact and entity profiles."""
