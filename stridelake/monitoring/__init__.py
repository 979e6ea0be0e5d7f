"""Operational reports on load runs, pending work and data quality."""
