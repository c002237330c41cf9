"""Credit underwriting and risk analytics on Apache Spark."""

__version__ = "1.0.0"
