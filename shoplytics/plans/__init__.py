"""Ready-to-run jobs.

Each job takes ``(spark, data_dir)`` plus keyword parameters with defaults,
reads the landed tables it needs from ``data_dir`` and returns a DataFrame.
Where a job's answer can be stated in plain SQL, the module keeps that SQL
beside it (DuckDB dialect, over views named after the tables) so tests can
check the Spark plan against an independent engine.
"""

# Default report date for dashboard-style jobs that take one day.
REPORT_DATE = "2026-05-10"
