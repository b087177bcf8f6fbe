"""Preparing documents for training language models: filters, deduplication, mixing, formatting."""
