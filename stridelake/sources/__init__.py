"""Data sources: landing tables, JSON Lines files and the live API."""
