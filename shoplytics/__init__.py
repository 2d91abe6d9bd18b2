"""shoplytics: e-commerce activity analytics on Spark.

The package turns raw shop-app logs, log-topic records and a database change
feed into the tables behind a real-time dashboard: daily active devices, order
revenue, coupon-abuse alerts and sales breakdowns.  Every job is a plain
``DataFrame -> DataFrame`` composition, so the same operators serve batch
backfills and Structured Streaming jobs.

Layout
------
``sources``    reading landed tables, topics and the change feed
``functions``  column-level helpers (JSON parsing, time columns, masking)
``operators``  reusable DataFrame operators grouped by subject
``sinks``      idempotent keyed merges into partitioned Parquet tables
``streaming``  Structured Streaming jobs built on the operators and sinks
``plans``      ready-to-run jobs of ``(spark, data_dir)`` with default parameters
"""

__version__ = "0.1.0"
