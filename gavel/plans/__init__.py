"""Whole jobs over the auction tables.

Functions named after a result take ``(spark, data_dir)``: they read the
tables stored as ``<data_dir>/<table>.parquet`` and return a DataFrame.
Lower-level functions take and return DataFrames.
"""
