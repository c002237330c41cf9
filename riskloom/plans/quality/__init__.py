"""Data quality checks for the modelling tables."""
