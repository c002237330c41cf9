"""Training and comparing default risk models."""
