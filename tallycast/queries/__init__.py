"""Exposes every job and report as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the archived tables, one ``<name>.parquet`` each. Queries that write use a
temporary store in shared scratch space and return the results read back from it.
"""
