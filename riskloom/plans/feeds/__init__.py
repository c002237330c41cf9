"""Backfills that run the incremental and streaming jobs on stored tables."""
