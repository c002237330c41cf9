"""Parsing, validating and encoding decision requests."""
