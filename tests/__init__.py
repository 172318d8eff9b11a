"""Tests for the filinghouse library."""
