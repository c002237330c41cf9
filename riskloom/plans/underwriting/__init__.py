"""Underwriting pipelines from raw applications through identity verification to features and decisions."""
