"""Structured Streaming jobs that incrementally update a store as movies, ratings and lookup responses arrive."""
