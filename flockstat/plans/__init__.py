"""Runnable jobs over a folder of input tables.

Every job takes ``(spark, root)``: ``root`` holds the input tables as
``<root>/<name>.parquet`` (see ``flockstat.sources.tables``).  Jobs that store
tables write into a fresh workspace under the session's ``spark.checkpoint.dir``
unless given a store.  Where a job's result can be stated in SQL, the module
also carries that SQL (DuckDB dialect, input tables as views) as a constant
named after what it computes; the tests compare the two.
"""
