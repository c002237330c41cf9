"""Bank account analysis jobs."""
