"""Predefined jobs and reports over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Input tables are never modified.
Queries that write use a new directory under the session's ``spark.checkpoint.dir``. To set the
output path yourself, call the underlying job in ``pinpost.plans`` or ``pinpost.streaming``.
"""
