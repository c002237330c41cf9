"""Structured Streaming jobs that tolerate restarts, late-arriving data and duplicate deliveries."""
