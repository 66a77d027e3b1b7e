"""Entry points that expose each job as a `(spark, data_dir)` function returning a DataFrame.

`data_dir` is a store or a folder of Parquet tables (see `sources.dataset.Dataset`) and is treated as read-only. Queries
that write use a scratch store in the session's checkpoint directory, making them dry runs. To persist the results,
pass `output` where supported, or call the underlying job with your own store.
"""
