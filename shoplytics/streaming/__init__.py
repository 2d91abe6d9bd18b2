"""Structured Streaming jobs.

Every job reads a landed table as a file stream (a Kafka source plugs in the
same way: it also yields ``value`` strings) and writes with ``foreachBatch``
into partitioned Parquet tables through idempotent keyed merges, so a
restarted query replays its last batch without changing the tables.
"""
