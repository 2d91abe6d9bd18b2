"""Preparing text for training language models: filtering, deduplication and packing."""
