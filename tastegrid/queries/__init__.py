"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries use the library's default settings. Those that run a job write its output to a scratch
directory. Where a query can be expressed in plain SQL, a ``*_SQL`` constant next to the function
holds the DuckDB equivalent, and the tests compare the two results.
"""
