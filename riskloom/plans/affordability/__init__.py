"""Income verification, credit report and debt analysis jobs."""
