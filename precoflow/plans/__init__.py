"""End-to-end jobs. Each module offers DataFrame-level functions and, for each
job, a ``run_*`` function taking ``(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` and returns the job's result."""
