"""Readers for landed tables, log topics and the database change feed."""
