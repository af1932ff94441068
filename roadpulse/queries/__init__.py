"""Every job and report, exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the fleet's tables as ``<name>.parquet`` and is read-only: jobs write their
outputs to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides DuckDB
reference SQL for the corresponding query module, which the tests use to verify its results.
"""
