"""Splitting and encoding the modelling tables."""
