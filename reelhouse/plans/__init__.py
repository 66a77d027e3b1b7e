"""Batch jobs that modify a store: full loads, incremental loads, metadata fetches and maintenance."""
