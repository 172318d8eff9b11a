"""Structured Streaming jobs that incrementally update the warehouse between monthly runs."""
