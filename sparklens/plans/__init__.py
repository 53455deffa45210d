"""Analytics jobs, one module per subject area.

Every public job takes ``(spark, root)``, where ``root`` is the folder holding
the input tables as ``<name>.parquet``, and returns a lazy DataFrame. Where a
job's result can be stated in plain SQL, the module keeps that SQL beside the
job as a constant ending in ``_SQL``; the tests run it in DuckDB over the same
tables and compare.
"""
