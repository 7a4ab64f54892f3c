"""Batch jobs. Each takes ``(spark, inputs)`` and returns a DataFrame.

``inputs`` is a directory of ``<table>.parquet`` datasets or an ``Inputs`` object. Jobs that write tables
also take ``output_dir``; if it is omitted, they write to a session-scoped temporary directory.

The ``*_sql`` modules hold the DuckDB reference queries that the tests compare job results against.
"""
