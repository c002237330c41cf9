"""Strict mode, in which jobs fail on invalid values."""
