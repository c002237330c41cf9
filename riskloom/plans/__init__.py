"""Ready-to-run jobs, grouped by domain.

A job is a function that takes a SparkSession and a data directory containing ``<table>.parquet`` for each input table,
and returns its main result. Jobs that also write reports or models accept an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.

If a job can be expressed in plain SQL, the equivalent query is stored next to it as ``<job>.sql``. It documents the
job, and the tests run it in DuckDB as an independent check.
"""
