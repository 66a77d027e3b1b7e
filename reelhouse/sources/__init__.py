"""Data sources and sinks: Parquet datasets, CSV folders, the metadata service and the store."""
