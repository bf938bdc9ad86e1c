"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate tables, topics, models and checkpoints
are written to a new scratch directory, so the input is never modified.
"""
