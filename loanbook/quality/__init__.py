"""Cleaning rules, their audit trail, and additional data quality checks."""
